"""Subscription-level history (a slowly changing dimension) and conversions.

Runs of equal ``level`` are found per user in event order. A per-user window over raw
rows would put a heavy user's whole history in one task, so this is done in two
steps: first within (user, day), keeping only rows whose level differs from the
previous row of that day (the first row of each day always stays); then per user over
those few candidate rows, where a run starts when the level differs from the previous
candidate. The first step spreads a heavy user over all its days; the second sees at
most one row per day plus one per change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from starforge.functions import utc_date, week_start
from starforge.functions.time import MS_PER_DAY
from starforge.sources.tables import read_source

_ORDER = ["ts", "src_file", "src_line"]


def user_level_history(log: DataFrame) -> DataFrame:
    """One row per run: user_id, level, valid_from, valid_to (next run's start), is_current."""
    rows = log.where(F.col("user_id").isNotNull() & F.col("level").isNotNull()).select(
        "user_id", "level", *_ORDER, F.floor(F.col("ts") / MS_PER_DAY).alias("_day"))
    in_day = Window.partitionBy("user_id", "_day").orderBy(*_ORDER)
    candidates = (rows.withColumn("_chg", F.coalesce(F.lag("level").over(in_day) != F.col("level"), F.lit(True)))
                  .where("_chg").drop("_chg"))
    per_user = Window.partitionBy("user_id").orderBy(*_ORDER)
    starts = (candidates.withColumn("_chg", F.coalesce(F.lag("level").over(per_user) != F.col("level"), F.lit(True)))
              .where("_chg").drop("_chg"))
    nxt = F.lead("ts").over(per_user)
    prev_level = F.lag("level").over(per_user)
    return starts.select(
        "user_id", "level", F.col("ts").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), prev_level.alias("previous_level"))


USER_LEVEL_HISTORY_SQL = """
WITH r AS (
  SELECT user_id, level, ts,
         LAG(level) OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) AS prev
  FROM (SELECT DISTINCT user_id, level, ts, src_file, src_line FROM log_events
        WHERE user_id IS NOT NULL AND level IS NOT NULL)),
s AS (SELECT user_id, level, ts FROM r WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, ts AS valid_from,
       LEAD(ts) OVER (PARTITION BY user_id ORDER BY ts) AS valid_to,
       LEAD(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL AS is_current
FROM s
"""


def user_level_history_job(spark, source_dir):
    from starforge.config import new_workspace
    from starforge.store import Warehouse

    wh = Warehouse(spark, new_workspace(spark, "user_level_history"))
    wh.write("user_level_history", user_level_history(read_source(spark, source_dir, "log_events")))
    return wh.read("user_level_history").drop("previous_level")


LEVEL_CONVERSIONS_PER_WEEK_SQL = """
WITH r AS (
  SELECT user_id, level, ts, src_file, src_line,
         LAG(level) OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) AS prev
  FROM (SELECT DISTINCT user_id, level, ts, src_file, src_line FROM log_events
        WHERE user_id IS NOT NULL AND level IS NOT NULL)),
c AS (SELECT user_id, level, prev, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week_start
      FROM r WHERE prev IS NOT NULL AND prev <> level)
SELECT week_start,
       COUNT(*) FILTER (WHERE prev = 'free' AND level = 'paid') AS upgrades,
       COUNT(*) FILTER (WHERE prev = 'paid' AND level = 'free') AS downgrades,
       COUNT(*) FILTER (WHERE NOT (prev = 'free' AND level = 'paid') AND NOT (prev = 'paid' AND level = 'free'))
         AS other_changes,
       COUNT(DISTINCT user_id) AS users
FROM c GROUP BY 1
"""


def level_conversions_per_week(log: DataFrame) -> DataFrame:
    changes = user_level_history(log).where(F.col("previous_level").isNotNull())
    up = (F.col("previous_level") == "free") & (F.col("level") == "paid")
    down = (F.col("previous_level") == "paid") & (F.col("level") == "free")
    return changes.groupBy(week_start(utc_date("valid_from")).alias("week_start")).agg(
        F.count(F.when(up, 1)).alias("upgrades"), F.count(F.when(down, 1)).alias("downgrades"),
        F.count(F.when(~up & ~down, 1)).alias("other_changes"), F.countDistinct("user_id").alias("users"))


def level_conversions_per_week_job(spark, source_dir):
    return level_conversions_per_week(read_source(spark, source_dir, "log_events"))
