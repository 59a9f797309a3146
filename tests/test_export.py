from fundlake.plans import queries
from fundlake.sources.export import LOAD_ORDER, WAREHOUSE_DDL, export_manifest


def test_export_plan_loads_dimensions_first_with_keys_and_counts(spark, tiny):
    star = queries.star_tables(spark, tiny)
    rows = export_manifest(star).orderBy("load_order").collect()
    assert [r.table_name for r in rows] == LOAD_ORDER == ["dim_ticker", "dim_report", "fact_analysis"]
    assert [r.n_rows for r in rows] == [star[name].count() for name in LOAD_ORDER]
    assert "PRIMARY KEY" in WAREHOUSE_DDL["dim_report"]
    assert WAREHOUSE_DDL["fact_analysis"].count("REFERENCES") == 2
