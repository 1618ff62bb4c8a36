"""Listening-activity analyses straight over the typed log rows.

Conventions: a play is a row whose ``page`` is exactly 'NextSong'; days and hours are
those of 1970-01-01 plus ``ts`` milliseconds (UTC, no session time zone); rows that
share ``(src_file, src_line)`` are copies of one delivered line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from starforge.functions import epoch_ms_to_timestamp, utc_date, week_start, weekday_sunday0
from starforge.functions.time import MS_PER_DAY, MS_PER_HOUR
from starforge.plans.star import is_play, latest_first_order
from starforge.schemas import STAGING_EVENT_WIDTHS
from starforge.sources.tables import read_source


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "log_events")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def one_copy_per_line(log: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a source line (copies are identical rows)."""
    return log.dropDuplicates(["src_file", "src_line"])


# -- listening profile ----------------------------------------------------------------------
PLAYS_BY_HOUR_AND_WEEKDAY_SQL = """
SELECT CAST(dayofweek(t) AS INT) AS weekday, CAST(hour(t) AS INT) AS hour,
       COUNT(*) AS plays,
       COUNT(*) FILTER (WHERE level = 'free') AS free_plays,
       COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays,
       COUNT(DISTINCT user_id) AS listeners
FROM (SELECT make_timestamp(ts * 1000) AS t, level, user_id FROM log_events WHERE page = 'NextSong')
GROUP BY ALL
"""


def plays_by_hour_and_weekday(log: DataFrame) -> DataFrame:
    t = epoch_ms_to_timestamp("ts")
    plays = log.where(is_play()).select(weekday_sunday0(t).alias("weekday"), F.hour(t).alias("hour"), "level", "user_id")
    return plays.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"),
        _count_if(F.col("level") == "free").alias("free_plays"),
        _count_if(F.col("level") == "paid").alias("paid_plays"),
        F.countDistinct("user_id").alias("listeners"))


def plays_by_hour_and_weekday_job(spark, source_dir):
    return plays_by_hour_and_weekday(_log(spark, source_dir))


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       COUNT(DISTINCT user_id) AS active_users,
       COUNT(DISTINCT user_id) FILTER (WHERE page = 'NextSong') AS playing_users,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays,
       CAST(COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE page = 'NextSong'), 0) AS paid_share
FROM log_events GROUP BY 1
"""


def daily_active_users(log: DataFrame) -> DataFrame:
    play = is_play()
    out = log.groupBy(utc_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct(F.when(play, F.col("user_id"))).alias("playing_users"),
        _count_if(play).alias("plays"),
        _count_if(play & (F.col("level") == "paid")).alias("paid_plays"))
    return out.withColumn("paid_share", F.when(F.col("plays") > 0, F.col("paid_plays") / F.col("plays")))


def daily_active_users_job(spark, source_dir):
    return daily_active_users(_log(spark, source_dir))


TOP_SONGS_PER_DAY_SQL = """
SELECT day, song, plays, CAST(rnk AS INT) AS rank FROM (
  SELECT day, song, plays, RANK() OVER (PARTITION BY day ORDER BY plays DESC) AS rnk FROM (
    SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, song, COUNT(*) AS plays
    FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 10
"""


def top_songs_per_day(log: DataFrame, top: int = 10) -> DataFrame:
    """Per day, the most played titles with competition rank <= ``top`` (ties kept).

    Counting is a partial aggregate; the ranking window is partitioned by day over the
    already-counted (day, song) rows, and the rank filter is planned as a group limit.
    """
    counts = (log.where(is_play() & F.col("song").isNotNull())
              .groupBy(utc_date("ts").alias("day"), "song").agg(F.count(F.lit(1)).alias("plays")))
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("plays").desc())))
    return ranked.where(F.col("rank") <= top)


def top_songs_per_day_job(spark, source_dir):
    return top_songs_per_day(_log(spark, source_dir))


# -- sessions and users --------------------------------------------------------------------
SESSION_SUMMARY_SQL = """
SELECT session_id, MIN(user_id) AS user_id, MIN(ts) AS start_ts, MAX(ts) AS end_ts,
       MAX(ts) - MIN(ts) AS duration_ms, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT song) FILTER (WHERE page = 'NextSong') AS distinct_songs
FROM (SELECT DISTINCT ON (src_file, src_line) * FROM log_events) GROUP BY session_id
"""


def session_summary(log: DataFrame) -> DataFrame:
    rows = one_copy_per_line(log)
    return rows.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        (F.max("ts") - F.min("ts")).alias("duration_ms"), F.count(F.lit(1)).alias("events"),
        _count_if(is_play()).alias("plays"),
        F.countDistinct(F.when(is_play(), F.col("song"))).alias("distinct_songs"))


def session_summary_job(spark, source_dir):
    return session_summary(_log(spark, source_dir))


CONCURRENT_SESSIONS_BY_USER_SQL = """
WITH s AS (SELECT session_id, MIN(user_id) AS user_id, MIN(ts) AS a, MAX(ts) AS b FROM log_events GROUP BY session_id HAVING MIN(user_id) IS NOT NULL),
edges AS (SELECT user_id, t, SUM(d) AS d FROM (SELECT user_id, a AS t, 1 AS d FROM s UNION ALL SELECT user_id, b, -1 FROM s) GROUP BY ALL),
levels AS (SELECT user_id, SUM(d) OVER w AS running, LEAD(t) OVER w - t AS ms FROM edges WINDOW w AS (PARTITION BY user_id ORDER BY t)),
o AS (SELECT user_id, COUNT(*) AS n FROM s WHERE EXISTS (
        SELECT 1 FROM s x WHERE x.user_id = s.user_id AND x.session_id <> s.session_id AND x.a < x.b AND s.a < s.b AND x.a < s.b AND s.a < x.b)
      GROUP BY user_id)
SELECT user_id, (SELECT COUNT(*) FROM s WHERE s.user_id = l.user_id) AS sessions, ANY_VALUE(o.n) AS overlapping_sessions,
       CAST(MAX(running) AS BIGINT) AS max_running, CAST(SUM(ms) FILTER (running >= 2) AS BIGINT) AS overlap_ms
FROM levels l JOIN o USING (user_id) GROUP BY user_id
"""


def concurrent_sessions_by_user(log: DataFrame) -> DataFrame:
    """Users with two or more sessions running at once: (user_id, sessions, overlapping_sessions, max_running,
    overlap_ms). A session runs up to, but not including, its last event, so sessions that only touch don't overlap.

    Sessions are cut at midnight and swept day by day, so that a user with very many of them is shared out.
    """
    sessions = log.groupBy("session_id").agg(F.min("user_id").alias("user_id"), F.min("ts").alias("start"), F.max("ts").alias("end")).where(
        F.col("user_id").isNotNull())
    day = F.lit(MS_PER_DAY)
    days = sessions.where(F.col("start") < F.col("end")).withColumn("day", F.explode(F.sequence(
        F.floor(F.col("start") / day), F.floor((F.col("end") - 1) / day))))
    pieces = days.select("user_id", "session_id", "day", F.greatest("start", F.col("day") * day).alias("a"),
                         F.least("end", (F.col("day") + 1) * day).alias("b"))

    in_order = Window.partitionBy("user_id", "day").orderBy("a", "b", "session_id")
    before = F.max("b").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    meets = F.coalesce(before > F.col("a"), F.lit(False)) | F.coalesce(F.lead("a").over(in_order) < F.col("b"), F.lit(False))
    overlapping = pieces.withColumn("meets", meets).where("meets").groupBy("user_id").agg(
        F.countDistinct("session_id").alias("overlapping_sessions"))

    edges = pieces.select("user_id", "day", F.explode(F.array(
        F.struct(F.col("a").alias("t"), F.lit(1).alias("step")), F.struct(F.col("b").alias("t"), F.lit(-1).alias("step")))).alias("e"))
    edges = edges.groupBy("user_id", "day", "e.t").agg(F.sum("e.step").alias("step"))
    by_time = Window.partitionBy("user_id", "day").orderBy("t")
    levels = edges.select("user_id", F.sum("step").over(by_time).alias("running"), (F.lead("t").over(by_time) - F.col("t")).alias("ms"))
    running = levels.where(F.col("running") >= 2).groupBy("user_id").agg(F.max("running").alias("max_running"), F.sum("ms").alias("overlap_ms"))
    return sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions")).join(overlapping, "user_id").join(running, "user_id").select(
        "user_id", "sessions", "overlapping_sessions", "max_running", "overlap_ms")


def concurrent_sessions_by_user_job(spark, source_dir):
    return concurrent_sessions_by_user(_log(spark, source_dir))


USER_LISTENING_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (src_file, src_line) * FROM log_events WHERE user_id IS NOT NULL),
cur AS (SELECT user_id, level FROM d
        QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, src_file, src_line) = 1)
SELECT user_id, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT song) FILTER (WHERE page = 'NextSong') AS songs, COUNT(DISTINCT session_id) AS sessions,
       MIN(ts) FILTER (WHERE page = 'NextSong') AS first_play_ts, MAX(ts) FILTER (WHERE page = 'NextSong') AS last_play_ts,
       ANY_VALUE(cur.level) AS current_level
FROM d JOIN cur USING (user_id) GROUP BY user_id HAVING COUNT(*) FILTER (WHERE page = 'NextSong') > 0
"""


def user_listening_summary(log: DataFrame) -> DataFrame:
    """Per user with plays: plays, distinct songs, sessions, first and last play, and the
    level of the latest event (ties on ts go to the earliest source line)."""
    rows = one_copy_per_line(log).where(F.col("user_id").isNotNull())
    play = is_play()
    latest = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(latest_first_order(rows))])
    out = rows.groupBy("user_id").agg(
        _count_if(play).alias("plays"),
        F.countDistinct(F.when(play, F.col("song"))).alias("songs"),
        F.countDistinct("session_id").alias("sessions"),
        F.min(F.when(play, F.col("ts"))).alias("first_play_ts"),
        F.max(F.when(play, F.col("ts"))).alias("last_play_ts"),
        F.min_by("level", latest).alias("current_level"))
    return out.where(F.col("plays") > 0)


def user_listening_summary_job(spark, source_dir):
    return user_listening_summary(_log(spark, source_dir))


WEEKLY_LISTENER_RETENTION_SQL = """
WITH uw AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS wk
  FROM log_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, MIN(wk) AS cohort_week FROM uw GROUP BY user_id),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((uw.wk - c.cohort_week) / 7 AS INT) AS week_offset,
       sizes.cohort_users, COUNT(*) AS active_users
FROM uw JOIN c USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY 1, 2, 3
"""


def weekly_listener_retention(log: DataFrame) -> DataFrame:
    """Cohorts by first week; the (user, week) table is per user small, so the cohort
    window (partitioned by user) never concentrates a heavy user's rows."""
    user_weeks = (log.where(F.col("user_id").isNotNull())
                  .select("user_id", week_start(utc_date("ts")).alias("week")).distinct())
    with_cohort = user_weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = with_cohort.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")) \
        .agg(F.count(F.lit(1)).alias("active_users"))
    sizes = active.where(F.col("week_offset") == 0).select("cohort_week", F.col("active_users").alias("cohort_users"))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_users", "active_users")


def weekly_listener_retention_job(spark, source_dir):
    return weekly_listener_retention(_log(spark, source_dir))


# -- deliveries and load checks -------------------------------------------------------------
LATE_ARRIVING_EVENTS_SQL = """
SELECT src_file, file_date,
       COUNT(*) FILTER (WHERE event_date < file_date) AS late_rows, COUNT(*) AS rows,
       CAST(MAX(file_date - event_date) FILTER (WHERE event_date < file_date) AS INT) AS max_days_late
FROM (SELECT src_file, CAST(regexp_extract(src_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS file_date,
             CAST(make_timestamp(ts * 1000) AS DATE) AS event_date FROM log_events)
GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE event_date < file_date) > 0
"""


def late_arriving_events(log: DataFrame) -> DataFrame:
    file_date = F.try_to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1))
    rows = log.select("src_file", file_date.alias("file_date"), utc_date("ts").alias("event_date"))
    late = F.col("event_date") < F.col("file_date")
    out = rows.groupBy("src_file", "file_date").agg(
        _count_if(late).alias("late_rows"), F.count(F.lit(1)).alias("rows"),
        F.max(F.when(late, F.datediff("file_date", "event_date"))).cast("int").alias("max_days_late"))
    return out.where(F.col("late_rows") > 0)


def late_arriving_events_job(spark, source_dir):
    return late_arriving_events(_log(spark, source_dir))


CHECK_COLUMN_RULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {w} AS limit_bytes, COUNT(*) FILTER (WHERE octet_length(encode({c})) > {w}) AS rows, "
    f"CAST(MAX(octet_length(encode({c}))) AS INT) AS max_bytes FROM log_events "
    f"HAVING COUNT(*) FILTER (WHERE octet_length(encode({c})) > {w}) > 0"
    for c, w in STAGING_EVENT_WIDTHS.items())


def check_column_rules(log: DataFrame, widths: dict[str, int] = STAGING_EVENT_WIDTHS) -> DataFrame:
    """Per text column, rows over its declared byte width and the widest value, in one scan."""
    aggs = []
    for c, w in widths.items():
        n = F.octet_length(c)
        aggs += [_count_if(n > w).alias(f"{c}__rows"), F.max(n).alias(f"{c}__max")]
    wide = log.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("limit_bytes"),
                 F.col(f"{c}__rows").alias("rows"), F.col(f"{c}__max").cast("int").alias("max_bytes"))
        for c, w in widths.items()])).alias("r")).select("r.*")
    return stacked.where(F.col("rows") > 0)


def check_column_rules_job(spark, source_dir):
    return check_column_rules(_log(spark, source_dir))


SOURCE_FILE_COUNTS_SQL = """
SELECT 'log_json' AS source, src_file, COUNT(*) AS records FROM log_json GROUP BY src_file
UNION ALL SELECT 'ticket_lines', src_file, COUNT(*) FROM ticket_lines GROUP BY src_file
UNION ALL SELECT 'song_records', src_file, COUNT(*) FROM song_records GROUP BY src_file
UNION ALL SELECT 'log_events', src_file, COUNT(*) FROM log_events GROUP BY src_file
"""


def source_file_counts(sources: dict[str, DataFrame]) -> DataFrame:
    frames = [df.select(F.lit(name).alias("source"), "src_file") for name, df in sources.items()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("source", "src_file").agg(F.count(F.lit(1)).alias("records"))


def source_file_counts_job(spark, source_dir):
    return source_file_counts({n: read_source(spark, source_dir, n)
                               for n in ("log_json", "ticket_lines", "song_records", "log_events")})


DEDUPE_LOG_EVENTS_SQL = "SELECT *, COUNT(*) AS copies FROM log_events GROUP BY ALL"


def dedupe_log_events(log: DataFrame) -> DataFrame:
    """Each distinct row with its number of copies. Nearly all rows differ, so they are not counted before the shuffle:
    that would hold a task's whole split in memory and save nothing."""
    return log.repartition("src_file", "src_line").groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_log_events_job(spark, source_dir):
    return dedupe_log_events(_log(spark, source_dir))


def sample_play_events(log: DataFrame, fraction: float = 0.01, seed: int = 20181101) -> DataFrame:
    """Bernoulli sample of play rows: each row (each copy separately) kept with ``fraction``."""
    return log.where(is_play()).sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_play_events_job(spark, source_dir):
    return sample_play_events(_log(spark, source_dir))


# -- listening time and geography -------------------------------------------------------------
LISTENING_TIME_BY_LEVEL_SQL = """
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, level, COUNT(*) AS plays,
       SUM(length) AS listened_seconds, COUNT(DISTINCT user_id) AS listeners
FROM log_events WHERE page = 'NextSong' GROUP BY 1, 2
"""


def listening_time_by_level(log: DataFrame) -> DataFrame:
    """Per day and subscription level: plays, seconds listened (sum of played lengths,
    NULL lengths ignored) and distinct listeners; how much free and paid users listen."""
    return log.where(is_play()).groupBy(utc_date("ts").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("length").alias("listened_seconds"),
        F.countDistinct("user_id").alias("listeners"))


def listening_time_by_level_job(spark, source_dir):
    return listening_time_by_level(_log(spark, source_dir))


PLAYS_BY_LOCATION_SQL = """
SELECT location, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners,
       COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays
FROM log_events WHERE page = 'NextSong' GROUP BY location
"""


def plays_by_location(log: DataFrame) -> DataFrame:
    """Plays, distinct listeners and paid plays per listener location (NULL kept as its own row)."""
    return log.where(is_play()).groupBy("location").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"),
        _count_if(F.col("level") == "paid").alias("paid_plays"))


def plays_by_location_job(spark, source_dir):
    return plays_by_location(_log(spark, source_dir))


# -- skipped songs ---------------------------------------------------------------------------
SONG_SKIP_RATES_SQL = """
WITH plays AS (
  SELECT DISTINCT src_file, src_line, session_id, ts, song, length FROM log_events WHERE page = 'NextSong'
), timed AS (
  SELECT song, length, (MIN(ts) OVER (PARTITION BY session_id ORDER BY ts
                                      RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) - ts) / 1000.0::DOUBLE AS seconds
  FROM plays
)
SELECT song, COUNT(*) AS timed_plays, COUNT(*) FILTER (WHERE seconds < length) AS skipped_plays,
       COUNT(*) FILTER (WHERE seconds < length)::DOUBLE / COUNT(*) AS skip_rate,
       AVG(LEAST(seconds / length, 1.0)) AS heard_share
FROM timed WHERE song IS NOT NULL AND length > 0 AND seconds IS NOT NULL GROUP BY song
"""


def song_skip_rates(log: DataFrame) -> DataFrame:
    """Per song title, how many of its plays were cut short by the session's next play, and how much of it was heard.

    A session's last plays have no end and are left out. Ends are looked for within the hour first
    and else in the session's next hour with plays, so a session that never closes is no single window.
    """
    plays = one_copy_per_line(log.where(is_play()).select("src_file", "src_line", "session_id", "ts", "song", "length")).withColumn(
        "hour", F.floor(F.col("ts") / MS_PER_HOUR))
    later = Window.partitionBy("session_id", "hour").orderBy(F.desc("ts")).rangeBetween(Window.unboundedPreceding, -1)
    next_hours = plays.groupBy("session_id", "hour").agg(F.min("ts").alias("first_ts")).select(
        "session_id", "hour", F.lead("first_ts").over(Window.partitionBy("session_id").orderBy("hour")).alias("next_hour_ts"))
    end = F.coalesce("end_ts", "next_hour_ts")
    timed = plays.withColumn("end_ts", F.min("ts").over(later)).where(F.col("song").isNotNull() & (F.col("length") > 0)).join(
        next_hours, ["session_id", "hour"]).where(end.isNotNull()).select("song", "length", ((end - F.col("ts")) / 1000).alias("seconds"))
    skipped = _count_if(F.col("seconds") < F.col("length"))
    return timed.groupBy("song").agg(
        F.count(F.lit(1)).alias("timed_plays"), skipped.alias("skipped_plays"), (skipped / F.count(F.lit(1))).alias("skip_rate"),
        F.avg(F.least(F.col("seconds") / F.col("length"), F.lit(1.0))).alias("heard_share"))


def song_skip_rates_job(spark, source_dir):
    return song_skip_rates(_log(spark, source_dir))
