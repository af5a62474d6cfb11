import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkscope.llm.batches import slice_text_batches, hash_words
from tests.llm.support import split_words

EDGE_CASE_TEXTS = st.text("aAbÉé\0\x1c\xa0😀 \t\n\v\f\r", max_size=40)


@settings(deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text("ab", max_size=30), min_size=1, max_size=6))
def test_hashes_match_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts]).slice(1))
    words = [word for text in texts for word in split_words(text, lower=True)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist(), strict=True)))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


def test_bounds_slice_size_without_splitting_texts():
    texts = ["a" * length for length in (3, 0, 50, 4, 4, 4, 0)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches([pa.record_batch({"text": texts})], 10)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(batch[1:])) <= 10 for batch in slices)
