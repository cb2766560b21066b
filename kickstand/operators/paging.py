"""Keyset pagination: each page starts strictly after a cursor rather than at an offset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence, when

from kickstand.functions.clock import floor_div
from kickstand.functions.cursors import encode_cursor
from kickstand.operators.ranking import top_n_rows

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 200


def check_page_size(page_size: int) -> None:
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page size must be from 1 to {MAX_PAGE_SIZE}, not {page_size}"
        )


def get_first_page(
    df: DataFrame, order: Column, cursor_text: Column, page_size: int
) -> DataFrame:
    """Return the first `page_size` rows with `position` and `next_cursor` (null if none remain)."""
    check_page_size(page_size)
    lookahead_df = top_n_rows(df, [order], page_size + 1)
    page_window = Window.partitionBy()
    last_cursor_text = F.max(when(col("position") == page_size, cursor_text)).over(
        page_window
    )
    next_cursor = when(
        F.max("position").over(page_window) > page_size, encode_cursor(last_cursor_text)
    )
    return lookahead_df.withColumn("next_cursor", next_cursor).filter(
        col("position") <= page_size
    )


def paginate(
    numbered_df: DataFrame, keys: Sequence[str], cursor_text: Column, page_size: int
) -> DataFrame:
    """Split rows with a per-key `position` into pages, adding `page_no` and `next_cursor`.

    Each page's first row is also copied to the previous page as a lookahead row, signalling that
    a next page exists. A window partition therefore holds at most `page_size + 1` rows.
    """
    check_page_size(page_size)
    page_no = floor_div(col("position") - 1, page_size) + 1
    prev_row_page_no = greatest(floor_div(col("position") - 2, page_size) + 1, lit(1))
    lookahead_df = numbered_df.withColumn(
        "page_no", explode(sequence(prev_row_page_no, page_no))
    )
    page_window = Window.partitionBy(*keys, "page_no")
    page_end = col("page_no") * page_size
    last_cursor = F.max(
        when(col("position") == page_end, encode_cursor(cursor_text))
    ).over(page_window)
    next_cursor = when(F.max("position").over(page_window) > page_end, last_cursor)
    paged_df = lookahead_df.withColumn("next_cursor", next_cursor)
    return paged_df.filter(col("position") <= page_end).drop("position")
