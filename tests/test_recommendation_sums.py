"""Test that recommendation input is partitioned so sums aggregate map-side before the shuffle."""

from pyspark.sql.functions import spark_partition_id

from ourives.models import recommendations


def test_interactions_are_partitioned_by_customer(spread_spark):
    history_df = spread_spark.range(4000).selectExpr(
        "id % 100 AS id_cliente", "id % 19 AS produto"
    )
    interactions_df = recommendations._build_interactions(history_df)
    assert interactions_df.count() == 100 * 19
    assert interactions_df.select(spark_partition_id()).distinct().count() > 1
    assert (
        interactions_df.select("id_cliente", spark_partition_id()).distinct().count()
        == 100
    )
