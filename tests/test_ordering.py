import random

from pyspark.sql import functions as F

from fundlake.operators import ordering


def test_numbers_run_on_over_groups_far_apart(spark):
    draw = random.Random(4)
    groups = [-(2**63), -5, 0, 1, 2**22 - 1, 2**22, 2**44, 2**44 + 2**22, 2**63 - 1] + [draw.randrange(2**62) for _ in range(40)]
    rows = sorted({(group, place) for group in groups for place in draw.sample(range(50), 3)})
    table = spark.createDataFrame(draw.sample(rows, len(rows)), "g long, place int")
    numbered = ordering.number_rows(table, F.col("g"), [F.col("place")], "number", start=1)
    assert {(row.g, row.place): row.number for row in numbered.collect()} == {row: i for i, row in enumerate(rows, 1)}


def test_no_rows_have_no_numbers(spark):
    table = spark.createDataFrame([], "g long, place int")
    assert ordering.number_rows(table, F.col("g"), [F.col("place")], "number").collect() == []


def test_no_window_runs_over_all_groups(spark):
    counts = spark.createDataFrame([(1, 2)], "_grp long, _n long")
    plan = ordering.rows_before(counts)._jdf.queryExecution().analyzed().toString()
    assert plan.count("windowspecdefinition") == plan.count("windowspecdefinition(_block") == ordering.LEVELS
