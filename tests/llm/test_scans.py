"""Tests for PII and secret detection. All addresses, numbers and credentials here are fake."""

import base64
import hashlib
import random
import re
import zlib
from string import ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import lit, unhex

from kickstand.llm import queries
from kickstand.llm.personal_data import find_personal_data
from kickstand.llm.secret_scan import find_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, get_physical_plan

BASE62 = digits + ascii_uppercase + ascii_lowercase


def extract_digits(match):
    return re.sub(r"\D", "", match[0])


def passes_luhn(number):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
    )
    return sum(map(int, doubled)) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PII_FRAGMENTS = [
    *"@@..--  +()_%\néİ٣",
    *("a", "Z", "x.org", "0", "1", "25", "256", "0007", "1.2."),
    *("+1 ", "555", "4111 1111", "11111111"),
]
SECRET_FRAGMENTS = [
    *"==::  \"'\n-éİſK",
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "api",
        "AKIA",
        "akia",
        "x",
    ),
    *("ABCDEFGH", "0123456789ab", "deadbeefcafe", "12345678"),
]


def reference_regex_scan(text, patterns):
    matches = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(spark, scan_fn, texts):
    """Return the (kind, matched text) pairs detected in each text."""
    rows = scan_fn(make_documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [(kind, text[start:end]) for kind, start, end in row.spans]
        for text, row in zip(texts, rows)
    ]


def encode_in_base(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**power % base] for power in reversed(range(width))
    )


@pytest.mark.parametrize(
    ("find", "kinds", "parts"),
    [
        (find_personal_data, PII_PATTERNS, PII_FRAGMENTS),
        (find_secrets, SECRET_PATTERNS, SECRET_FRAGMENTS),
    ],
)
def test_anchor_based_scan_matches_full_text_regex_scan(spark, find, kinds, parts):
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(4000)]
    seen_kinds = set()
    for row in find(make_documents(spark, enumerate(texts))).drop("masked").collect():
        base_spans = [tuple(span) for span in row.spans if span.kind in kinds]
        assert base_spans == reference_regex_scan(texts[row.doc_id], kinds), texts[
            row.doc_id
        ]
        seen_kinds |= {kind for kind, _, _ in base_spans}
    assert seen_kinds == set(kinds)


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.personal_data_report, PII_PATTERNS),
        (queries.secret_report, SECRET_PATTERNS),
    ],
)
def test_reports_count_and_hash_base_spans(
    spark, sample_dir, sample_texts, query, kinds
):
    report = query(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count("ArrowEvalPython") == 1
    )
    assert report.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    rows = report.collect()
    assert len(rows) == len(sample_texts)
    for doc_id, *counts, digest, spans in rows:
        expected = reference_regex_scan(sample_texts[doc_id], kinds)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert counts == [sum(span[0] == kind for span in expected) for kind in kinds]
        assert (digest, spans) == (
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_detects_additional_pii_by_format_and_context_keywords(spark):
    cases = {
        "ask kim [at] example [dot] org.": [
            ("spelled_email", "kim [at] example [dot] org")
        ],
        "see ftp://kim:pw@files/x": [("login_url", "ftp://kim:pw@files")],
        "from 2001:db8::8a2e:370, not 12:30:45 or a::b": [
            ("ipv6", "2001:db8::8a2e:370")
        ],
        "at 12 Made Up Street, on the street": [("street", "12 Made Up Street")],
        "Tel: (555) 555-0100; hotel 5555550100": [("local_phone", "(555) 555-0100")],
        "IBAN GB82 WEST 1234 5698 7654 32.": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "IBAN GB83 WEST 1234 5698 7654 32.": [],
        "Account no. 12345678, account 12": [("account", "12345678")],
        "SSN: 123-45-6789 or ssn 000-45-6789": [("ssn", "123-45-6789")],
    }
    assert collect_spans(spark, find_personal_data, list(cases)) == list(cases.values())


def test_detects_tokens_only_with_valid_checksum_or_structure(spark):
    body = "MadeUpForThisTestOnly".ljust(30, "Z")
    token = "ghp_" + body + encode_in_base(zlib.crc32(body.encode()), BASE62, 6)
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    checksummed = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    wallet_key = encode_in_base(
        int.from_bytes(checksummed), re.sub("[0IOl]", "", BASE62), 111
    )
    jwt = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode() + ".e30." + "Z" * 20
    pem_block = "{0}BEGIN {1}{0}\n{2}\n{0}END {1}{0}".format(
        "-" * 5, "EC PRIVATE KEY", "Z" * 64
    )
    cases = {
        f"é {token}.": [("checked_token", token)],
        token.replace("Made", "Mode"): [],
        f"({wallet_key})": [("wallet_key", wallet_key)],
        wallet_key[:50] + wallet_key[50:].swapcase(): [],
        f"Bearer {jwt}": [("web_token", jwt)],
        "eyJub3Q" + jwt[20:]: [],
        pem_block: [("private_key", pem_block)],
        pem_block[:-10]: [],
    }
    assert collect_spans(spark, find_secrets, list(cases)) == list(cases.values())


def test_masking_merges_overlapping_spans(spark):
    text = f"😀 token = '{'ab12' * 8}' and {'0f' * 12}!"
    assert (
        find_secrets(make_documents(spark, [(1, text)])).first().masked
        == "😀 [assign]' and [hex]!"
    )


@pytest.mark.parametrize("find", [find_personal_data, find_secrets])
def test_edge_case_rows_pass_through(spark, find):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "plain"), (50, "twice"), (50, "twice")]
    result = [tuple(row) for row in find(make_documents(spark, rows)).collect()]
    assert result == [(doc_id, [], text or "") for doc_id, text in rows]
    assert find(make_documents(spark, [])).count() == 0
    invalid_utf8_df = make_documents(spark, [(1, "")]).withColumn(
        "text", unhex(lit("61ff")).cast("string")
    )
    assert find(invalid_utf8_df).first().masked == "a�"


def test_long_texts_are_fully_scanned_in_linear_time(spark):
    fillers = ["a", "7", "1.", "a@", "+1", "a%40", "f:", "token", "eyJ", "AKIA "]
    texts = [f"{filler * 200_000} kim@example.org secret=made.up" for filler in fillers]
    assert {spans[-1] for spans in collect_spans(spark, find_personal_data, texts)} == {
        ("email", "kim@example.org")
    }
    assert {spans[-1] for spans in collect_spans(spark, find_secrets, texts)} == {
        ("assign", "secret=made.up")
    }
