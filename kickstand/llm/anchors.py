"""Anchor-based span detection: scan each text with Aho-Corasick and run parsers only at matches.

Offsets are zero-based code point indices, and span ends are exclusive.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from kickstand.llm.texts import sliced_udf, sanitize_text

# Takes a text, an anchor's start offset and the minimum allowed offset; returns a span or None.
Parser = Callable[[str, int, int], tuple[int, int] | None]

LOWERCASE_TABLE = bytes(range(256)).lower()

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class Rule(NamedTuple):
    """Detection rule for one kind of span.

    `anchors` are matched after the text's ASCII characters are mapped through the byte translation
    table `folding`. `parse` expands a match to a candidate span, which is kept if its text passes
    `valid`. Candidates of the same kind never overlap: the leftmost takes precedence, even if it
    later fails validation.
    """

    kind: str
    anchors: Sequence[str]
    parse: Parser
    valid: Callable[[str], bool] = bool
    folding: bytes = LOWERCASE_TABLE


def make_regex_parser(pattern: str, prefix_chars: str = "") -> Parser:
    """Build a parser that scans backward over `prefix_chars` and matches `pattern` from there."""
    match_pattern = re.compile(pattern, re.ASCII).match

    def parse(text: str, start: int, min_start: int) -> tuple[int, int] | None:
        while start > min_start and text[start - 1] in prefix_chars:
            start -= 1
        match = match_pattern(text, start)
        return match.span() if match else None

    return parse


def make_keyword_parser(keyword: str, pattern: str) -> Parser:
    """Build a parser for a value after a case-insensitive keyword; the span is the value only."""
    match_pattern = re.compile(
        rf"\b(?i:{keyword})[ .:#=]{{1,4}}({pattern})", re.ASCII
    ).match

    def parse(text: str, start: int, min_start: int) -> tuple[int, int] | None:
        match = match_pattern(text, start)
        return match.span(1) if match else None

    return parse


def scan(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, the detected `spans` and the `masked` text for each row of `docs`.

    Spans (`kind`, `start`, `end`) are sorted by start offset, then by rule order. Masking replaces
    each span with `[kind]` and merges overlapping spans into the first. There is no shuffle, so
    null and duplicate ids pass through unchanged.
    """
    find_spans_udf = sliced_udf(
        _Scanner(rules), "array<struct<kind:string, start:int, end:int>>"
    )
    mask_udf = sliced_udf(_mask_texts, "string")
    spans_df = docs.select(
        "doc_id", "text", find_spans_udf(sanitize_text()).alias("spans")
    )
    return spans_df.select(
        "doc_id", "spans", mask_udf(sanitize_text(), "spans").alias("masked")
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        rule_indices_by_anchor = defaultdict(list)
        for rule_idx, rule in enumerate(rules):
            for anchor in rule.anchors:
                rule_indices_by_anchor[rule.folding, anchor].append(rule_idx)
        self.automata = {rule.folding: ahocorasick.Automaton() for rule in rules}
        for (folding, anchor), rule_indices in rule_indices_by_anchor.items():
            self.automata[folding].add_word(anchor, (len(anchor), rule_indices))
        for automaton in self.automata.values():
            automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array([self.spans(text) for text in texts.to_pylist()], _SPANS_TYPE)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        last_ends = [0] * len(self.rules)
        matches = []
        for anchor_start, rule_idx in self._hits(text):
            rule = self.rules[rule_idx]
            if anchor_start >= last_ends[rule_idx] and (
                span := rule.parse(text, anchor_start, last_ends[rule_idx])
            ):
                start, last_ends[rule_idx] = span
                if rule.valid(text[start : last_ends[rule_idx]]):
                    matches.append((start, rule_idx, last_ends[rule_idx]))
        return [
            (self.rules[rule_idx].kind, start, end)
            for start, rule_idx, end in sorted(matches)
        ]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        byte_per_code_point = text.encode("ascii", "replace")
        for folding, automaton in self.automata.items():
            folded_text = byte_per_code_point.translate(folding).decode("ascii")
            for last_idx, (length, rule_indices) in automaton.iter(folded_text):
                for rule_idx in rule_indices:
                    yield last_idx + 1 - length, rule_idx


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string())


def _mask_spans(text: str, spans: Iterable[dict]) -> str:
    parts, last_end = [], 0
    for span in spans:
        if span["start"] >= last_end:
            parts += text[last_end : span["start"]], f"[{span['kind']}]"
        last_end = max(last_end, span["end"])
    return "".join([*parts, text[last_end:]])
