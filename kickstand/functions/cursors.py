"""Opaque pagination cursors that encode the sort key of a page's last row as URL-safe base64."""

import base64
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate


class InvalidCursor(ValueError):
    """Raised when a pagination cursor is malformed."""


def encode_cursor(sort_key: Column) -> Column:
    """Encode a string sort key as a cursor."""
    # Spark line-wraps long base64 output; `translate` removes characters with no replacement.
    return translate(F.base64(sort_key.cast("binary")), "+/\r\n", "-_")


def decode_cursor(cursor: str | None) -> str | None:
    """Decode a cursor to its sort key, or return None for a missing or empty cursor."""
    if not cursor:
        return None
    try:
        return base64.b64decode(cursor, altchars=b"-_", validate=True).decode()
    except ValueError as error:
        raise InvalidCursor(f"unreadable cursor: {cursor!r}") from error


def decode_time_cursor(cursor: str | None) -> datetime | None:
    """Decode a cursor to a timestamp, assuming UTC if it has no offset."""
    sort_key = decode_cursor(cursor)
    if sort_key is None:
        return None
    try:
        timestamp = datetime.fromisoformat(sort_key)
    except ValueError as error:
        raise InvalidCursor(f"cursor holds no time: {cursor!r}") from error
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
