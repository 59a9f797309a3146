"""Export of the published star to an external SQL warehouse over JDBC.

The warehouse declares the keys the lake checks with its audits: a primary key
on each table and the fact table's references to both dimensions. Dimensions
are written before the fact table so the references hold at every point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Load order and DDL of the warehouse tables.
WAREHOUSE_DDL = {
    "dim_ticker": (
        "CREATE TABLE dim_ticker (ticker VARCHAR(255) NOT NULL PRIMARY KEY, "
        "company_name VARCHAR(255), sector VARCHAR(255), average_sentiment DOUBLE PRECISION)"
    ),
    "dim_report": (
        "CREATE TABLE dim_report (ticker VARCHAR(255) NOT NULL, report_date DATE NOT NULL, "
        "total_revenue DOUBLE PRECISION, net_income DOUBLE PRECISION, total_expenses DOUBLE PRECISION, "
        "gross_profit DOUBLE PRECISION, eps DOUBLE PRECISION, PRIMARY KEY (ticker, report_date))"
    ),
    "fact_analysis": (
        "CREATE TABLE fact_analysis (fact_id BIGINT NOT NULL PRIMARY KEY, ticker VARCHAR(255), "
        "report_date DATE, FOREIGN KEY (ticker) REFERENCES dim_ticker (ticker), "
        "FOREIGN KEY (ticker, report_date) REFERENCES dim_report (ticker, report_date))"
    ),
}
LOAD_ORDER = ["dim_ticker", "dim_report", "fact_analysis"]


def export_manifest(star: dict[str, DataFrame]) -> DataFrame:
    """One row per warehouse table in load order: name, position, DDL and row count."""
    parts = [
        star[name].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.lit(i + 1).alias("load_order"),
            F.lit(WAREHOUSE_DDL[name]).alias("ddl"),
            "n_rows",
        )
        for i, name in enumerate(LOAD_ORDER)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_to_warehouse(
    star: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    num_partitions: int = 8,
    batch_size: int = 10000,
) -> None:
    """Append the star into existing warehouse tables, dimensions first.

    The tables are expected to exist with the DDL above (keys declared); the
    JDBC writer batches inserts and opens at most ``num_partitions`` connections.
    """
    for name in LOAD_ORDER:
        (
            star[name]
            .write.mode("append")
            .option("batchsize", batch_size)
            .option("numPartitions", num_partitions)
            .jdbc(url, name, properties=properties)
        )
