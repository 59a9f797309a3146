"""Column-level helpers shared by the operators (all built-in Spark expressions)."""

from fundlake.functions.scalars import (
    decimal_text_to_double,
    decimal_text_to_float,
    finite_or_null,
    html_cell_text,
    published_date,
    published_timestamp,
    quarter_start,
    utc_date,
)
