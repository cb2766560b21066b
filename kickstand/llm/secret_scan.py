"""Detect credentials in text using a keyword prefilter, anchored regexes and checksums."""

import base64
import hashlib
import json
import re
import zlib
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from kickstand.llm.anchors import Rule, make_regex_parser, scan

_BASE62 = digits + ascii_uppercase + ascii_lowercase
_BASE58 = "".join(character for character in _BASE62 if character not in "0IOl")

# Bare hex strings have no keyword, so map every hex digit to "0" and anchor on a run of zeros.
_HEX_TO_ZERO = bytes.maketrans(b"0123456789abcdef", b"0" * 16)
_MIN_HEX_LENGTH = 24


def _decode_base_n(text: str, alphabet: str) -> int:
    return reduce(
        lambda acc, character: acc * len(alphabet) + alphabet.index(character), text, 0
    )


def _assigns_long_value(text: str) -> bool:
    return len(re.split("[:=]", text, maxsplit=1)[1].lstrip(" \"'")) >= 6


def _has_valid_crc32(token: str) -> bool:
    """Check that the last 6 characters are the base62-encoded CRC-32 of the preceding 30."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], _BASE62)


def _has_valid_base58_checksum(key: str) -> bool:
    """Check that the last 4 bytes match the first 4 of the 78-byte payload's double SHA-256."""
    decoded = _decode_base_n(key, _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _has_jwt_alg_header(token: str) -> bool:
    try:
        return "alg" in json.loads(
            base64.urlsafe_b64decode(token.partition(".")[0] + "==")
        )
    except (ValueError, RecursionError):
        return False


BASE_RULES = (
    Rule(
        "assign",
        ["password", "passwd", "secret", "token", "apikey", "api_key"],
        make_regex_parser(
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[\w+/.=-]+"""
        ),
        _assigns_long_value,
    ),
    Rule("access", ["akia"], make_regex_parser(r"AKIA[A-Z0-9]{16,}")),
    Rule(
        "hex",
        ["0" * _MIN_HEX_LENGTH],
        make_regex_parser(r"[0-9a-f]+"),
        folding=_HEX_TO_ZERO,
    ),
)

# Prefixes of GitHub and npm tokens, which use the same checksum scheme.
_CRC_PREFIXES = ("gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_")

EXTENDED_RULES = (
    Rule(
        "checked_token",
        _CRC_PREFIXES,
        make_regex_parser(rf"\b(?:{'|'.join(_CRC_PREFIXES)})[A-Za-z0-9]{{36}}\b"),
        _has_valid_crc32,
    ),
    Rule(
        "wallet_key",
        ["xprv"],
        make_regex_parser(rf"\bxprv[{_BASE58}]{{107}}\b"),
        _has_valid_base58_checksum,
    ),
    Rule(
        "web_token",
        ["eyj"],
        make_regex_parser(r"(?<![\w.-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}"),
        _has_jwt_alg_header,
    ),
    Rule(
        "private_key",
        ["-----begin "],
        make_regex_parser(
            r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[\sA-Za-z0-9+/=]{48,}+-----END \1-----"
        ),
    ),
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the detected secret `spans` and the `masked` text for each input row.

    The base rules have no checksum and rely on minimum lengths: 6 characters for values assigned to
    a sensitive name such as `password`, 20 for access key ids and 24 for lowercase hex strings.
    Tokens with an embedded CRC-32 and wallet keys must have a valid checksum, JWTs must have a
    decodable header, and private keys must be a complete PEM block. Spans from different rules may
    overlap.

    Null or empty texts have no spans. Null and duplicate ids pass through.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    return scan(docs, BASE_RULES + EXTENDED_RULES)
