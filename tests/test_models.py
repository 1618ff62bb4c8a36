"""Held-out checks for the two models, whose outputs are not fixed row for row."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starforge.plans import ml
from starforge.plans.etl import star_warehouse
from starforge.sources.tables import read_source
from tests.conftest import data_dir


def test_churn_risk_ranks_held_out_users(spark):
    out = ml.predict_user_churn(read_source(spark, data_dir("sf0.1"), "log_events"))
    assert out.select("user_id").distinct().count() == out.count()
    test = out.where(F.col("split") == "test").select(F.col("churned").cast("double").alias("label"),
                                                     F.col("churn_risk").alias("rawPrediction"))
    assert test.where("label = 1").count() > 0
    assert BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test) >= 0.75


def test_recommendations_are_unplayed_catalogue_songs(spark, sf001):
    wh = star_warehouse(spark, sf001, "test-recommend")
    recs = ml.recommend_songs(wh.read("songplays"), top=5)
    played = wh.read("songplays").select("user_id", "song_id").distinct()
    assert recs.count() > 0
    assert recs.join(played, ["user_id", "song_id"]).isEmpty()
    assert recs.join(wh.read("songs"), "song_id", "left_anti").isEmpty()
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("top"))
    assert per_user.where((F.col("n") > 5) | (F.col("top") != F.col("n"))).isEmpty()


def test_every_user_gets_enough_recommendations(spark, sf001):
    wh = star_warehouse(spark, sf001, "test-recommend-depth")
    plays = wh.read("songplays").where(F.col("song_id").isNotNull())
    recs = ml.recommend_songs(plays, top=10)
    catalogue = plays.select("song_id").distinct().count()
    played = plays.groupBy("user_id").agg(F.countDistinct("song_id").alias("n"))
    expected = played.select("user_id", F.least(F.lit(10), F.lit(catalogue) - F.col("n")).alias("want"))
    got = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("got"))
    short = expected.join(got, "user_id", "left").where(F.coalesce("got", F.lit(0)) < F.col("want"))
    assert short.isEmpty()


def test_best_unplayed_items_equal_those_of_all_scores(spark):
    import numpy as np

    rng = np.random.default_rng(5)  # factors of very different lengths, as popular and rare songs have
    u, v = rng.normal(size=(40, 4)), rng.normal(size=(900, 4)) * rng.pareto(1.5, size=(900, 1))
    u, v = u.astype("float32"), v.astype("float32")
    scores = u @ v.T
    # The first user has played nearly everything, the others their five best songs.
    played = [(0, i) for i in range(897)] + [(k, int(i)) for k in range(1, 40) for i in np.argsort(-scores[k])[:5]]
    users, items = (spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(x)], "id int, features array<float>") for x in (u, v))
    got = ml.best_unplayed(users, items, spark.createDataFrame(played, "user int, item int"), top=6, blocks=3, first_items=20).collect()
    for k, i in played:
        scores[k, i] = -np.inf
    want = {(k, r + 1): int(i) for k in range(40) for r, i in enumerate(np.argsort(-scores[k])[:6]) if scores[k, i] > -np.inf}
    assert {(r.user, r["rank"]): r.item for r in got} == want
