"""The ticker universe: the ordered list of index constituents.

Each fetched index page carries a constituents table (class ``wikitable
sortable``) whose rows hold a ticker in their first cell. The universe is the
distinct tickers in page order, then row order, numbered 0..n-1 by first
occurrence. Extraction is done with Spark's regular expressions, one page per
row, so it scales with the number of pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.scalars import html_cell_text
from fundlake.operators.ordering import number_rows

# First <table> whose class attribute contains both "wikitable" and "sortable";
# group 1 is the table body. Nested tables are not supported.
CONSTITUENT_TABLE_PATTERN = (
    r"(?is)<table\b"
    r"(?=[^>]*\sclass\s*=\s*[\"'][^\"']*wikitable)"
    r"(?=[^>]*\sclass\s*=\s*[\"'][^\"']*sortable)"
    r"[^>]*>(.*?)(?:</table\s*>|$)"
)
COMMENT_PATTERN = r"(?s)<!--.*?(?:-->|$)"
ROW_SPLIT_PATTERN = r"(?i)<tr\b"
HAS_DATA_CELL_PATTERN = r"(?i)<td\b"
# Content of the first <td> of a row, up to its end tag or the next cell/row.
FIRST_DATA_CELL_PATTERN = r"(?is)<td\b[^>]*>(.*?)(?:</td\s*>|<td\b|<th\b|</tr\s*>|$)"


def constituent_candidates(pages: DataFrame) -> DataFrame:
    """One row per table row with a data cell: (page_id, row_pos, ticker)."""
    shown = F.regexp_replace("html", COMMENT_PATTERN, "")
    tables = pages.select("page_id", F.regexp_extract(shown, CONSTITUENT_TABLE_PATTERN, 1).alias("body"))
    rows = tables.select(
        "page_id", F.posexplode(F.split("body", ROW_SPLIT_PATTERN)).alias("row_pos", "row_html")
    ).where((F.col("row_pos") > 0) & F.col("row_html").rlike(HAS_DATA_CELL_PATTERN))
    cells = rows.select(
        "page_id",
        "row_pos",
        html_cell_text(F.regexp_extract("row_html", FIRST_DATA_CELL_PATTERN, 1)).alias("ticker"),
    )
    return cells.where(F.col("ticker") != "")


def universe_from_pages(pages: DataFrame) -> DataFrame:
    """Ordered distinct tickers: (ticker, universe_pos), positions 0..n-1 without gaps.

    A ticker listed on several pages is placed at its first occurrence, ordered by
    page_id and then by row position within the page.
    """
    first = constituent_candidates(pages).groupBy("ticker").agg(
        F.min(F.struct("page_id", "row_pos")).alias("first")
    )
    first = first.select("ticker", F.col("first.page_id").alias("page_id"), F.col("first.row_pos").alias("row_pos"))
    numbered = number_rows(first, F.col("page_id"), [F.col("row_pos")], "universe_pos", start=0)
    return numbered.select("ticker", "universe_pos")
