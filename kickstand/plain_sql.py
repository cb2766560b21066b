"""Reference SQL implementations of the queries.

Most queries have a `.sql` file of the same name alongside them, written in the DuckDB dialect and
not optimized for scale. The tests compare the results of the two. A `{{ name }}` placeholder
includes another file as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _files()


def load_statement(name: str) -> str:
    """Return the named SQL with placeholders expanded, over views named after the source tables."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
