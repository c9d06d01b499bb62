"""Exact ranks of every row when one key holds most of them."""

from pyspark.sql import functions as F

from agendaflow.operators.ranking import id_block, rank_all


def test_ranks_of_a_million_wide_rows_are_dense(spark):
    rows = spark.range(1_200_000).select(
        F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id") % 40).alias("tenant"),
        (F.col("id") * 7919 % 1_200_000).alias("position"),
        F.repeat(F.col("id").cast("string"), 12).alias("wide"))
    ranked = rank_all(rows, ["tenant"], [F.col("position")], [id_block("position")])
    per_tenant = ranked.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("rank").alias("d"),
        F.min("rank").alias("low"), F.max("rank").alias("high"))
    assert per_tenant.filter("n <> d OR low <> 1 OR high <> n").count() == 0
    assert per_tenant.agg(F.sum("n")).first()[0] == 1_200_000
    assert per_tenant.agg(F.max("n")).first()[0] > 800_000


def test_ranks_follow_the_order_with_nulls_and_sparse_ids(spark):
    rows = spark.createDataFrame(
        [(None, None, 5), (None, "b", 1), (1, None, 900_000), (1, "a", 3), (1, "a", 250_001)],
        "tenant long, label string, id long")
    order = [F.col("label").asc_nulls_first(), F.col("id")]
    ranked = rank_all(rows, ["tenant"], order, [F.col("label"), id_block("id")])
    assert {(r.tenant, r.id): r["rank"] for r in ranked.collect()} == {
        (None, 5): 1, (None, 1): 2, (1, 900_000): 1, (1, 3): 2, (1, 250_001): 3}
