"""The generic operators on small inputs built here."""

from pyspark.sql import functions as F

from starforge.operators import first_per_key, with_dense_ids
from starforge.operators.parallelism import deal_evenly, spread
from starforge.operators.ranking import rank_desc
from starforge.operators.sketches import heavy_hitters


def test_dense_ids_follow_the_order_and_handle_empty_input(spark):
    df = spark.createDataFrame([(k, s) for k in range(50) for s in ("b", "a", None)], "k int, s string")
    ids = with_dense_ids(df, "id", [F.col("k").desc(), F.col("s").asc_nulls_first()], num_partitions=4)
    rows = sorted((r.id, r.k, r.s) for r in ids.collect())
    assert [r[0] for r in rows] == list(range(1, 151))
    assert rows[:3] == [(1, 49, None), (2, 49, "a"), (3, 49, "b")]
    assert with_dense_ids(df.where("k < 0"), "id", [F.col("k")]).count() == 0


def test_rank_shares_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", 1)], "name string, plays int")
    assert {r.name: r.rank for r in rank_desc(df, "plays").collect()} == {"b": 1, "a": 2, "c": 2, "d": 4}


def test_first_per_key_puts_nulls_where_the_order_says(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 2000, "y"), (1, 0, "z"), (2, None, "w")],
                               "k int, year int, v string")
    chosen = first_per_key(df, ["k"], [F.col("year").isNull(), F.col("year")], ["year", "v"])
    assert {(r.k, r.v) for r in chosen.collect()} == {(1, "z"), (2, "w")}


def test_heavy_hitters_stay_within_their_bound(spark):
    # A third of the rows share one value; the rest are spread over many values.
    values = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "song string").repartition(8)
    got = {r.song: r.est_count for r in heavy_hitters(df, "song", k=5, capacity=50).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= len(values) / 50
    assert len(got) == 5


def test_spread_only_touches_narrow_inputs(spark):
    wide = spark.range(100).repartition(32)
    assert spread(wide, 8) is wide
    assert spread(spark.range(100).coalesce(1), 8).rdd.getNumPartitions() == 8


def test_rows_of_a_single_row_group_are_dealt_over_all_tasks(spark):
    lopsided = spark.range(1000).repartition(16, F.lit(1))
    assert lopsided.rdd.getNumPartitions() == 16
    per_task = [len(rows) for rows in deal_evenly(lopsided).rdd.glom().collect()]
    assert sum(per_task) == 1000 and min(per_task) > 0
