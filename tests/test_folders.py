import pytest
from pyspark.sql import functions as F

from fieldledger.sources.folders import Folder
from fieldledger.sources.scratch import materialize_bucketed


def test_bucketed_tables_join_without_shuffle_and_leave_no_catalog_entry(
    spark, as_if_large
):
    tables_before = spark.catalog.listTables()
    left_df, right_df = (
        materialize_bucketed(spark.range(start, start + 50), "id") for start in (0, 40)
    )
    joined_df = left_df.join(right_df, "id")
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(row.id for row in joined_df.collect()) == list(range(40, 50))
    assert spark.catalog.listTables() == tables_before


def test_partitioned_write_creates_one_table_per_value(spark, out):
    df = spark.range(5).withColumn("side", F.expr("IF(id < 2, 'low', 'high')"))
    tables = Folder(spark, out).write_apart(df, "side", ["low", "high", "none"])
    assert {name: sorted(table.collect()) for name, table in tables.items()} == {
        "low": [(0,), (1,)],
        "high": [(2,), (3,), (4,)],
        "none": [],
    }
    assert sorted(path.name for path in out.iterdir()) == [
        "high.parquet",
        "low.parquet",
        "none.parquet",
    ]
    with pytest.raises(FileExistsError):
        Folder(spark, out).write_apart(df, "side", ["low", "high"])


def test_partitioned_write_rejects_unexpected_partition_value(spark, out):
    with pytest.raises(ValueError, match="side=high"):
        Folder(spark, out).write_apart(
            spark.range(1).withColumn("side", F.lit("high")), "side", ["low"]
        )
    assert list(out.iterdir()) == []
