"""Gap-free numbering of rows in a global order, without a global sort.

A plain ``row_number()`` over an unpartitioned window pulls every row into one
task. Here rows are first numbered inside their group (a bounded unit such as a
page or a block of tickers), then each group gets an offset from running sums over
the per-group counts. These run in levels: within blocks of neighbouring group
numbers, then over the blocks, so no task adds up more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups whose numbers differ in the last so many bits only share a block.
BLOCK_BITS = 22
#: Levels that cover all 64-bit group numbers, the last of them a single block.
LEVELS = 3


def rows_before(counts: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``_grp, _offset``: the rows in all earlier groups, from ``_grp`` (a whole number) and ``_n``."""
    block = F.shiftright("_grp", BLOCK_BITS) if levels > 1 else F.lit(0)
    earlier = Window.partitionBy("_block").orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("_block", block).select(
        "_block", "_grp", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    if levels == 1:
        return inside.drop("_block")
    blocks = rows_before(counts.groupBy(block.alias("_grp")).agg(F.sum("_n").alias("_n")), levels - 1)
    above = blocks.select(F.col("_grp").alias("_block"), F.col("_offset").alias("_above"))
    return inside.join(above, "_block").select("_grp", (F.col("_offset") + F.col("_above")).alias("_offset"))


def number_rows(
    df: DataFrame,
    group: Column,
    within: list[Column],
    alias: str,
    start: int = 0,
) -> DataFrame:
    """Add ``alias`` = start, start+1, ... in the order (group, *within).

    ``group`` must be a whole number whose groups are of bounded size;
    ``within`` must order the rows of a group totally, so numbers are
    deterministic across re-runs and task retries.
    """
    keyed = df.withColumn("_grp", group.cast("long"))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_grp").orderBy(*within))
    )
    counts = keyed.groupBy("_grp").agg(F.count(F.lit(1)).alias("_n"))
    return (
        local.join(rows_before(counts), "_grp")
        .withColumn(alias, (F.col("_offset") + F.col("_local") - 1 + F.lit(start)).cast("long"))
        .drop("_grp", "_local", "_offset")
    )
