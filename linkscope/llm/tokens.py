"""Encode texts as token ids using a Hugging Face ``tokenizers`` definition file."""

import json
import os
import re
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linkscope.llm.batches import to_list_array, get_utf8_buffers

# The regex that a byte-level tokenizer uses to split text before applying BPE merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Delimits the words in a batch. It cannot occur within a word because texts are split at its space.
_SEPARATOR, _SEPARATOR_ID = "[ ]", 2**32 - 2

# Much longer whitespace runs cause a stack overflow in tiktoken's regex engine.
_MAX_WORD_LENGTH = 100_000


def default_tokenizer_path() -> str:
    """Return the URI of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def build_encoder(
    tokenizer_json: str, escape_special: bool = False
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids, given the contents of a tokenizer file.

    No special tokens are added. A special token string in the input is encoded as that token, or as
    ordinary text if ``escape_special`` is set. Plain byte-level BPE uses a fast path that encodes each
    distinct word once with tiktoken, producing the same ids several times faster.
    """

    @cache
    def load_tokenizer() -> Tokenizer:
        hf_tokenizer = Tokenizer.from_str(tokenizer_json)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        hf_tokenizer.encode_special_tokens = escape_special
        return hf_tokenizer

    config = json.loads(tokenizer_json)
    if not (ranks := _byte_ranks(config)):
        return partial(_encode_texts, load_tokenizer())
    special_pattern = (
        ""
        if escape_special
        else "|".join(re.escape(token["content"]) for token in config["added_tokens"])
    )
    special_tokens = {_SEPARATOR: _SEPARATOR_ID}
    encoding = tiktoken.Encoding(
        "words",
        pat_str=_PRE_TOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        if (
            special_pattern
            and pc.any(
                has_special := pc.match_substring_regex(texts, special_pattern)
            ).as_py()
        ):
            parts = [
                encode(texts.filter(pc.invert(has_special))),
                _encode_texts(load_tokenizer(), texts.filter(has_special)),
            ]
            return pa.concat_arrays(parts).take(
                pc.sort_indices(pc.sort_indices(has_special))
            )
        words, first_word_indices = _split_into_words(texts)
        dict_array = words.dictionary_encode()
        if (
            not 0
            < (pc.max(pc.binary_length(dict_array.dictionary)).as_py() or 0)
            <= _MAX_WORD_LENGTH
        ):
            return _encode_texts(load_tokenizer(), texts)
        ids = encoding.encode_to_numpy(
            _SEPARATOR.join([*dict_array.dictionary.to_pylist(), ""]),
            allowed_special="all",
        )
        is_separator = ids == _SEPARATOR_ID
        ids_by_word = to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        ).take(dict_array.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(first_word_indices), ids_by_word.values
        )

    return encode


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.uint32()))


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the tokenizer is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = not (
        config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    ) and pre_tokenizer.get("use_regex", True)
    if not (
        is_plain
        and model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token, -1) for token in merged_tokens]
    if ids != sorted(set(ids)) or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return None
    # ByteLevel maps printable bytes to themselves and all other bytes to code points starting at 256.
    alphabet = sorted(ByteLevel.alphabet())
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    return {
        token.translate(code_point_to_byte).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged_tokens
    }


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and the index of each text's first word.

    Texts are split before each space followed by a visible character, since no token crosses that boundary.
    """
    data, text_offsets = get_utf8_buffers(texts)
    space_offsets = np.flatnonzero(data[:-1] == 0x20)
    next_bytes = data[space_offsets + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_offsets[
            (next_bytes > 0x20) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)
