"""Detect personal data (PII) by matching around anchors: at-signs, URL schemes, digits, keywords."""

import ipaddress
import re
from string import ascii_letters, digits, hexdigits

from pyspark.sql import DataFrame

from kickstand.llm.anchors import Rule, make_keyword_parser, make_regex_parser, scan

# Street name suffixes.
_STREET_TYPES = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")
_STREET_TYPE_PATTERN = re.compile(rf" (?:{'|'.join(_STREET_TYPES)})\b")
_STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,15}){1,3}\Z"
)
_MAX_STREET_PREFIX_LENGTH = 57


def _parse_street_address(text: str, anchor: int, floor: int) -> tuple[int, int] | None:
    type_match = _STREET_TYPE_PATTERN.match(text, anchor)
    search_start = max(floor, anchor - _MAX_STREET_PREFIX_LENGTH)
    prefix_match = type_match and _STREET_PREFIX_PATTERN.search(
        text, search_start, anchor
    )
    return (prefix_match.start(), type_match.end()) if prefix_match else None


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    reversed_digits = _extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


def _is_local_phone(text: str) -> bool:
    return 7 <= len(_extract_digits(text)) <= 15


def _is_ipv6(text: str) -> bool:
    """Validate an IPv6 address, requiring three groups and a digit to exclude code like `a::b`."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(text.replace(":", " ").split()) >= 3 and bool(_extract_digits(text))


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_OBFUSCATED_AT = ("[at]", "(at)", " [at] ", " (at) ", "%40")
_OBFUSCATED_DOT = r"(?:\.| ?\[dot\] ?| ?\(dot\) ?)"

BASE_RULES = (
    Rule(
        "email",
        ["@"],
        make_regex_parser(
            r"[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _EMAIL_LOCAL_CHARS
        ),
    ),
    Rule(
        "ip",
        [f"{digit}." for digit in digits],
        make_regex_parser(r"\d++(?:\.\d++){3}", digits),
        _is_ip,
    ),
    Rule("card", digits, make_regex_parser(r"\d(?:[ -]?\d)++"), _is_card),
    Rule("phone", ["+"], make_regex_parser(r"\+\d[ ().\d-]+\d"), _is_phone),
)

EXTENDED_RULES = (
    Rule(
        "spelled_email",
        _OBFUSCATED_AT,
        make_regex_parser(
            rf"(?i)[\w.+-]++(?:{'|'.join(map(re.escape, _OBFUSCATED_AT))})"
            rf"[a-z0-9-]++(?:{_OBFUSCATED_DOT}[a-z0-9-]++)++",
            _EMAIL_LOCAL_CHARS.replace("%", ""),
        ),
    ),
    Rule(
        "login_url",
        ["://"],
        make_regex_parser(r"[A-Za-z]++://[^\s/:@]++:[^\s/@]++@[\w.-]+", ascii_letters),
    ),
    Rule(
        "ipv6",
        [":"],
        make_regex_parser(
            r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])", hexdigits
        ),
        _is_ipv6,
    ),
    Rule(
        "street",
        [f" {street_type.lower()}" for street_type in _STREET_TYPES],
        _parse_street_address,
    ),
    Rule(
        "local_phone",
        ["fax", "mobile", "phone", "tel"],
        make_keyword_parser(
            "fax|mobile|phone|tel(?:ephone)?", r"\(?\d[ ().\d-]{4,20}\d\b"
        ),
        _is_local_phone,
    ),
    Rule(
        "iban",
        ["iban"],
        make_keyword_parser(
            "iban", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
        ),
        _is_iban,
    ),
    Rule(
        "account",
        ["account", "acct"],
        make_keyword_parser(
            r"(?:account|acct\.?)(?: number| no)?", r"\d(?:-?\d){7,16}\b"
        ),
    ),
    Rule(
        "ssn",
        ["social security", "ssn"],
        make_keyword_parser(
            "social security(?: number| no)?|ssn", r"\d{3}-\d\d-\d{4}\b"
        ),
        _is_ssn,
    ),
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the detected PII `spans` and the `masked` text for each input row.

    The base rules detect email addresses, IPv4 addresses, card numbers that pass the Luhn check and
    international phone numbers. The extended rules add obfuscated email addresses, URLs with
    credentials, IPv6 and street addresses, and phone, bank account and social security numbers that
    follow a keyword. Rules are applied independently, so their spans may overlap.

    Null or empty texts have no spans. Null and duplicate ids pass through.
    Texts are never truncated, other columns are not read, and empty input returns no rows.
    """
    return scan(docs, BASE_RULES + EXTENDED_RULES)
