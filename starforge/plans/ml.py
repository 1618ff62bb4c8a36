"""Models over listening behaviour: song recommendations and churn risk (Spark ML)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window, functions as F

from starforge.functions.shipping import ship_with_tasks
from starforge.operators import with_dense_ids
from starforge.plans import star
from starforge.plans.etl import star_warehouse
from starforge.sources.tables import read_source

ship_with_tasks(__name__)


# -- recommendations -------------------------------------------------------------------------
_SCORED_SCHEMA = "user int, item int, score float"


def _score_block(top: int, users_at_once: int = 1000, items_at_once: int = 2000):
    """For batches of (id, features, played, floor), where ``played`` is NULL for items: each user's ``top`` best unplayed
    items with a score above the user's ``floor``. Items with long factors come first; a user is done when the product of
    both lengths, which no later score exceeds, is below the user's last place."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()

        def factors(part: pa.Table) -> tuple:
            return part["id"].to_numpy(), part["features"].combine_chunks().flatten().to_numpy().reshape(part.num_rows, -1)

        users, items = table.filter(table["played"].is_valid()), table.filter(table["played"].is_null())
        if not users.num_rows or not items.num_rows:
            return
        item_ids, v = factors(items)
        lengths = np.linalg.norm(v, axis=1) * 1.0001  # room for rounding
        order = np.argsort(-lengths, kind="stable")
        item_ids, v, lengths = item_ids[order], v[order], lengths[order]
        place = np.full(int(item_ids.max()) + 1, -1)
        place[item_ids] = np.arange(len(item_ids))
        for at in range(0, users.num_rows, users_at_once):
            some = users.slice(at, users_at_once)
            ids, u = factors(some)
            u_lengths = np.linalg.norm(u, axis=1)
            played = some["played"].combine_chunks()
            who, what = np.repeat(np.arange(len(ids)), played.value_lengths().to_numpy()), played.flatten().to_numpy()
            known = what < len(place)
            who, what = who[known], place[what[known]]
            by_place = np.argsort(what, kind="stable")
            who, what = who[by_place], what[by_place]
            best = np.full((len(ids), top), -np.inf, dtype=np.float32)
            best_items = np.full((len(ids), top), -1)
            floor = some["floor"].to_numpy()
            for start in range(0, len(v), items_at_once):
                open_ = np.flatnonzero(u_lengths * lengths[start] >= np.maximum(best.min(axis=1), floor))
                if not len(open_):
                    break
                end = min(start + items_at_once, len(v))
                scores = np.full((len(ids), end - start), -np.inf, dtype=np.float32)
                scores[open_] = u[open_] @ v[start:end].T
                first, last = np.searchsorted(what, [start, end])
                scores[who[first:last], what[first:last] - start] = -np.inf
                both = np.concatenate([best[open_], scores[open_]], axis=1)
                names = np.concatenate([best_items[open_], np.broadcast_to(item_ids[start:end], (len(open_), end - start))], axis=1)
                chosen = np.argpartition(-both, top - 1, axis=1)[:, :top]
                best[open_] = np.take_along_axis(both, chosen, axis=1)
                best_items[open_] = np.take_along_axis(names, chosen, axis=1)
            row, column = np.nonzero((best > -np.inf) & (best >= floor[:, None]))
            yield pa.RecordBatch.from_pydict({"user": ids[row].astype("int32"), "item": best_items[row, column].astype("int32"),
                                              "score": best[row, column]})
    return score


def best_unplayed(users: DataFrame, items: DataFrame, played: DataFrame, top: int, blocks: int | None = None,
                  first_items: int = 50_000) -> DataFrame:
    """(user, item, score, rank): for each user the ``top`` items with the largest inner product of both factors, without
    those ``played`` (user, item). ``users`` and ``items`` are factors (id, features).

    Users are dealt over ``blocks``, and the items go to all of them, but in steps: first about ``first_items`` with the
    longest factors, then ten times as many, and so on, each only for users whose list a shorter factor could still enter.
    """
    def length(features: str):
        return F.sqrt(F.aggregate(features, F.lit(0.0), lambda total, x: total + x.cast("double") * x))

    b = blocks or 3 * users.sparkSession.sparkContext.defaultParallelism
    items = items.withColumn("length", length("features")).checkpoint(eager=True)
    lists = played.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("played"))
    waiting = users.join(lists, "id", "left").select("id", "features", F.coalesce("played", F.array().cast("array<int>")).alias("played"),
                                                     F.lit(float("-inf")).alias("floor")).checkpoint(eager=True)
    n_items, wanted, above, found = items.count(), first_items, float("inf"), None
    while True:
        last = wanted >= n_items
        least = -1.0 if last else items.agg(F.percentile_approx("length", 1 - wanted / n_items, 100_000)).first()[0]
        step = items.where((F.col("length") >= least) & (F.col("length") < above)).select(
            F.explode(F.sequence(F.lit(0), F.lit(b - 1))).alias("_task"), "id", "features",
            F.lit(None).cast("array<int>").alias("played"), F.lit(None).cast("double").alias("floor"))
        dealt = waiting.select(F.pmod("id", F.lit(b)).alias("_task"), *waiting.columns).unionByName(step).repartitionById(b, F.col("_task"))
        scored = dealt.drop("_task").mapInArrow(_score_block(top), _SCORED_SCHEMA)
        found = (scored if found is None else found.unionByName(scored)).checkpoint(eager=True)
        if last:
            break
        floors = found.groupBy(F.col("user").alias("id")).agg(F.sort_array(F.collect_list("score"), asc=False).alias("s")).select(
            "id", F.coalesce(F.try_element_at("s", F.lit(top)).cast("double"), F.lit(float("-inf"))).alias("floor"))
        waiting = waiting.drop("floor").join(floors, "id", "left").select("id", "features", "played", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
        waiting = waiting.where(length("features") * least * 1.0001 >= F.col("floor")).checkpoint(eager=True)
        if waiting.isEmpty():
            break
        wanted, above = wanted * 10, least
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def recommend_songs(songplays: DataFrame, top: int = 10, rank: int = 16, max_iter: int = 10,
                    reg: float = 0.1, alpha: float = 2.0, seed: int = 7) -> DataFrame:
    """Top ``top`` unplayed catalogue songs per user by implicit-feedback ALS over play counts.

    Every user is scored against every song that could enter their list (see ``best_unplayed``). Song ids are
    numbered densely on the cluster (no driver-side label index).
    """
    counts = (songplays.where(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
              .groupBy("user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays")))
    song_ids = with_dense_ids(counts.select("song_id").distinct(), "item", [F.col("song_id")])
    song_ids = song_ids.withColumn("item", F.col("item").cast("int"))
    ratings = counts.join(song_ids, "song_id").select(F.col("user_id").cast("int").alias("user"), "item", "plays")
    ratings = ratings.checkpoint(eager=True)
    als = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank, maxIter=max_iter,
              regParam=reg, alpha=alpha, coldStartStrategy="drop", seed=seed, checkpointInterval=5)
    model = als.fit(ratings)
    best = best_unplayed(model.userFactors, model.itemFactors, ratings.select("user", "item"), top)
    return best.join(song_ids, "item").select(
        F.col("user").alias("user_id"), "song_id", F.col("score").cast("double").alias("score"), "rank")


def recommend_songs_for_users_job(spark, source_dir):
    wh = star_warehouse(spark, source_dir, "recommend_songs_for_users", ("songs", "artists", "songplays"))
    return recommend_songs(wh.read("songplays"))


# -- churn -------------------------------------------------------------------------------------
CHURN_PAGE = "Cancellation Confirmation"
# Pages whose counts describe behaviour; the cancellation pages themselves are the label.
BEHAVIOUR_PAGES = ["NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
                   "Error", "Help", "Downgrade", "Upgrade", "Settings", "Home", "Logout", "Save Settings",
                   "Submit Downgrade", "Submit Upgrade", "About"]


def user_features(log: DataFrame) -> DataFrame:
    """One row per user: label (1 if the log shows a cancellation confirmation) and
    behaviour features, all from one aggregate over the user's rows."""
    rows = log.where(F.col("user_id").isNotNull())
    aggs = [F.max(F.when(F.col("page") == CHURN_PAGE, 1).otherwise(0)).cast("double").alias("label"),
            F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"),
            ((F.max("ts") - F.min("ts")) / 86_400_000.0).alias("days_active"),
            F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
            F.avg(F.when(star.is_play(), F.col("length"))).alias("mean_length")]
    aggs += [F.count(F.when(F.col("page") == p, 1)).alias(f"n_{i}") for i, p in enumerate(BEHAVIOUR_PAGES)]
    f = rows.groupBy("user_id").agg(*aggs)
    per_event = [(F.col(f"n_{i}") / F.col("events")).alias(f"r_{i}") for i in range(len(BEHAVIOUR_PAGES))]
    return f.select("user_id", "label", F.log1p("events").alias("log_events"),
                    F.log1p("sessions").alias("log_sessions"), "days_active", "paid_share",
                    F.coalesce("mean_length", F.lit(0.0)).alias("mean_length"), *per_event)


def churn_model(features: DataFrame, seed: int = 11):
    inputs = [c for c in features.columns if c not in ("user_id", "label", "split")]
    return Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           weightCol="weight"),
    ])


def predict_user_churn(log: DataFrame, test_fraction: float = 0.25, seed: int = 11) -> DataFrame:
    """Churn risk per user from a logistic regression trained on a hash-chosen part of
    the users (classes weighted by rarity); ``split`` says which part a user was in."""
    feats = user_features(log).withColumn(
        "split", F.when(F.pmod(F.xxhash64("user_id", F.lit(seed)), F.lit(100)) < int(test_fraction * 100),
                        F.lit("test")).otherwise(F.lit("train")))
    train = feats.where(F.col("split") == "train")
    rate = train.agg(F.avg("label")).first()[0] or 0.0
    w_pos = 0.5 / rate if rate > 0 else 1.0
    w_neg = 0.5 / (1 - rate) if rate < 1 else 1.0
    weighted = feats.withColumn("weight", F.when(F.col("label") == 1, w_pos).otherwise(w_neg))
    model = churn_model(feats, seed).fit(weighted.where(F.col("split") == "train"))
    scored = model.transform(weighted)
    return scored.select("user_id", F.col("label").cast("int").alias("churned"),
                         vector_to_array("probability")[1].alias("churn_risk"), "split")


def predict_user_churn_job(spark, source_dir):
    return predict_user_churn(read_source(spark, source_dir, "log_events"))
