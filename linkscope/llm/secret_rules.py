"""Secret detection rules and their checksum validators."""

import hashlib
import string
import zlib
from collections.abc import Callable
from functools import reduce
from re import Match
from typing import NamedTuple

# Base62, Base58 and Bech32 alphabets, ordered by digit value.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"

# Bech32 checksum generator coefficients, from BIP 173.
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


class SecretRule(NamedTuple):
    """Detection rule for one ``kind`` of secret: a regex ``pattern`` and a match validator, ``accepts``.

    Every valid match must start with one of the ASCII ``keywords`` (case-insensitive). No keyword may
    contain another, which ensures that hits are reported in start offset order. Rules for secrets
    without a fixed prefix also set ``alphabet``; the keyword search normalizes every character in the
    alphabet to its first character.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[Match], bool]
    alphabet: str = ""


def has_valid_crc32(body: str, checksum: str) -> bool:
    """Return whether ``checksum`` is the Base62-encoded CRC-32 of ``body``."""
    return zlib.crc32(body.encode()) == _decode_base_n(checksum, _BASE62)


def has_valid_base58_checksum(text: str) -> bool:
    """Return whether the last four decoded bytes match the start of the payload's double SHA-256 (Base58Check)."""
    value = _decode_base_n(text, _BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_valid_bech32_checksum(text: str) -> bool:
    """Return whether a Bech32 string has a valid checksum for its human-readable part (HRP) and data."""
    hrp, _, data = text.lower().rpartition("1")
    checksum = 1
    for value in (
        *(ord(c) >> 5 for c in hrp),
        0,
        *(ord(c) & 31 for c in hrp),
        *map(_BECH32.index, data),
    ):
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (high_bits >> bit & 1)
    return checksum == 1


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


# Secrets detected by pattern and length only.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    SecretRule(
        "hex",
        ("0" * 32,),
        "[0-9a-f]+",
        lambda match: len(match[0]) >= 32,
        alphabet="0123456789abcdef",
    ),
)

# Secrets with an embedded checksum, which filters out placeholders and other false positives.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        "gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})",
        lambda match: has_valid_crc32(match[1], match[2]),
    ),
    SecretRule(
        "npm",
        ("npm_",),
        "npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})",
        lambda match: has_valid_crc32(match[1], match[2]),
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        f"[xyzt]prv[{_BASE58}]{{107}}",
        lambda match: has_valid_base58_checksum(match[0]),
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        f"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        lambda match: has_valid_bech32_checksum(match[0]),
    ),
)

RULES = (*BASE_RULES, *CHECKSUM_RULES)
