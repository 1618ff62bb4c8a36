"""Analyst reports and integrity audits over the loaded star, plus catalogue reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge.config import new_workspace
from starforge.functions import weekday_sunday0, whole_seconds
from starforge.functions.numbers import ROUNDINGS
from starforge.operators import broadcast_if_small, first_per_key, with_dense_ids
from starforge.operators.ranking import rank_desc
from starforge.plans import star
from starforge.plans.etl import star_warehouse
from starforge.sources.tables import read_source
from starforge.store import Warehouse


# -- which songs are users listening to ------------------------------------------------------
TOP_SONGS_BY_PLAYS_SQL = star.STAR_SQL_CTES + """,
t AS (SELECT song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners FROM songplays
      WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT t.song_id, s.title, a.name AS artist_name, t.plays, t.listeners,
       CAST(RANK() OVER (ORDER BY t.plays DESC) AS INT) AS rank
FROM t LEFT JOIN songs s USING (song_id) LEFT JOIN artists a ON a.artist_id = s.artist_id
"""


def top_songs_by_plays(songplays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    per_song = songplays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"))
    names = songs.select("song_id", "title", "artist_id").join(
        artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
    named = per_song.join(names, "song_id", "left")
    return rank_desc(named, "plays").select("song_id", "title", "artist_name", "plays", "listeners", "rank")


def top_songs_by_plays_job(spark, source_dir):
    wh = star_warehouse(spark, source_dir, "top_songs_by_plays", ("songs", "artists", "songplays"))
    return top_songs_by_plays(wh.read("songplays"), wh.read("songs"), wh.read("artists"))


TOP_ARTISTS_BY_PLAYS_SQL = star.STAR_SQL_CTES + """,
t AS (SELECT artist_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners, COUNT(DISTINCT song_id) AS songs
      FROM songplays WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT t.artist_id, a.name, t.plays, t.listeners, t.songs, CAST(RANK() OVER (ORDER BY t.plays DESC) AS INT) AS rank
FROM t LEFT JOIN artists a USING (artist_id)
"""


def top_artists_by_plays(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    per_artist = songplays.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("listeners"),
        F.countDistinct("song_id").alias("songs"))
    named = per_artist.join(artists.select("artist_id", "name"), "artist_id", "left")
    return rank_desc(named, "plays").select("artist_id", "name", "plays", "listeners", "songs", "rank")


def top_artists_by_plays_job(spark, source_dir):
    wh = star_warehouse(spark, source_dir, "top_artists_by_plays", ("artists", "songplays"))
    return top_artists_by_plays(wh.read("songplays"), wh.read("artists"))


def star_lookup(songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every play with user, song, artist and calendar details; left joins keep unmatched plays.

    hour and weekday are derived from ``start_time`` itself: the time dimension holds
    every event timestamp with exactly these values, and joining it (nearly as large
    as the log) would shuffle the whole fact for two integers.
    """
    # Dimensions within the broadcast limit never shuffle the fact; larger ones join by key.
    titles, few_songs = broadcast_if_small(songs.select("song_id", "title"))
    names, few_artists = broadcast_if_small(artists.select("artist_id", F.col("name").alias("artist_name")))
    people, _ = broadcast_if_small(users.select("user_id", "first_name", "last_name"))
    if few_songs and few_artists:
        out = songplays.join(titles, "song_id", "left").join(names, "artist_id", "left")
    else:
        # Plays without a song would all meet in one task: they go around the joins.
        matched = F.col("song_id").isNotNull() | F.col("artist_id").isNotNull()
        found = songplays.where(matched).join(titles, "song_id", "left").join(names, "artist_id", "left")
        others = songplays.where(~matched).withColumns({c: F.lit(None).cast("string") for c in ("title", "artist_name")})
        out = found.unionByName(others)
    return out.join(people, "user_id", "left").select("songplay_id", "start_time", "user_id", "first_name", "last_name", "level", "title",
                      "artist_name", F.hour("start_time").alias("hour"),
                      weekday_sunday0(F.col("start_time")).alias("weekday"))


def star_lookup_job(spark, source_dir):
    wh = star_warehouse(spark, source_dir, "star_lookup", ("users", "songs", "artists", "songplays"))
    return star_lookup(wh.read("songplays"), wh.read("users"), wh.read("songs"), wh.read("artists"))


# -- integrity audits -------------------------------------------------------------------------
def _key_report(df: DataFrame, table: str, keys: list[str], text=None) -> DataFrame:
    """Key values held by several rows, or NULL. Rows are grouped on the typed key
    columns; only the reported keys are turned into text (``text``, default a cast)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    flagged = counted.where(any_null | (F.col("rows") > 1))
    shown = text if text is not None else F.col(keys[0]).cast("string")
    return flagged.select(F.lit(table).alias("table_name"), shown.alias("key_value"), "rows")


AUDIT_PRIMARY_KEYS_SQL = star.STAR_SQL_CTES + """
SELECT 'song_records' AS table_name, song_id AS key_value, COUNT(*) AS rows FROM song_records GROUP BY song_id
  HAVING COUNT(*) > 1 OR song_id IS NULL
UNION ALL SELECT 'log_events', src_file || ':' || CAST(src_line AS VARCHAR), COUNT(*) FROM log_events
  GROUP BY src_file, src_line HAVING COUNT(*) > 1 OR src_file IS NULL OR src_line IS NULL
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM artists GROUP BY artist_id HAVING COUNT(*) > 1 OR artist_id IS NULL
UNION ALL SELECT 'users', CAST(user_id AS VARCHAR), COUNT(*) FROM users GROUP BY user_id
  HAVING COUNT(*) > 1 OR user_id IS NULL
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songs GROUP BY song_id HAVING COUNT(*) > 1 OR song_id IS NULL
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), COUNT(*) FROM time GROUP BY start_time
  HAVING COUNT(*) > 1 OR start_time IS NULL
"""


def audit_primary_keys(tables: dict[str, DataFrame], song_records: DataFrame, log_events: DataFrame) -> DataFrame:
    """NULL or repeated key values of the star tables and of the raw song and log keys."""
    reports = [
        _key_report(song_records, "song_records", ["song_id"]),
        _key_report(log_events, "log_events", ["src_file", "src_line"],
                    F.concat(F.col("src_file"), F.lit(":"), F.col("src_line").cast("string"))),
        _key_report(tables["artists"], "artists", ["artist_id"]),
        _key_report(tables["users"], "users", ["user_id"]),
        _key_report(tables["songs"], "songs", ["song_id"]),
        _key_report(tables["time"], "time", ["start_time"], F.date_format("start_time", "yyyy-MM-dd HH:mm:ss.SSS")),
        _key_report(tables["songplays"], "songplays", ["songplay_id"]),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def audit_primary_keys_job(spark, source_dir):
    wh = star_warehouse(spark, source_dir, "audit_primary_keys")
    tables = {t: wh.read(t) for t in ("artists", "users", "songs", "time", "songplays")}
    return audit_primary_keys(tables, read_source(spark, source_dir, "song_records"),
                              read_source(spark, source_dir, "log_events"))


AUDIT_FOREIGN_KEYS_SQL = star.STAR_SQL_CTES + """
SELECT 'songplays.user_id' AS child, CAST(user_id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM songplays
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
UNION ALL SELECT 'songplays.song_id', song_id, COUNT(*) FROM songplays
  WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs) GROUP BY song_id
UNION ALL SELECT 'songplays.artist_id', artist_id, COUNT(*) FROM songplays
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists) GROUP BY artist_id
UNION ALL SELECT 'songs.artist_id', artist_id, COUNT(*) FROM songs
  WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists) GROUP BY artist_id
"""


FOREIGN_KEYS = [
    ("songplays", "user_id", "users", "user_id"),
    ("songplays", "song_id", "songs", "song_id"),
    ("songplays", "artist_id", "artists", "artist_id"),
    ("songs", "artist_id", "artists", "artist_id"),
]


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references with no parent row, with how many child rows hold each."""
    reports = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        refs = tables[child].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
        keys = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = refs.join(keys, col, "left_anti")
        reports.append(orphans.select(F.lit(f"{child}.{col}").alias("child"),
                                      F.col(col).cast("string").alias("key_value"), "rows"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def audit_foreign_keys_job(spark, source_dir):
    wh = star_warehouse(spark, source_dir, "audit_foreign_keys", ("users", "songs", "artists", "songplays"))
    return audit_foreign_keys({t: wh.read(t) for t in ("songplays", "users", "songs", "artists")})


USERS_DROPPED_BY_LATEST_EVENT_SQL = """
WITH l AS (SELECT user_id, page, ts FROM log_events WHERE user_id IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, src_file, src_line) = 1),
p AS (SELECT user_id, COUNT(*) AS plays FROM log_events WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY 1),
m AS (SELECT user_id, MAX(ts) AS latest_ts FROM log_events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CAST(l.user_id AS INTEGER) AS user_id, p.plays, m.latest_ts, l.page AS latest_page
FROM l JOIN p USING (user_id) JOIN m USING (user_id) WHERE l.page <> 'NextSong'
"""


def users_dropped_by_latest_event(log_events: DataFrame) -> DataFrame:
    """Users with plays whose latest event (the one the users dimension ranks first) is
    not a play. One aggregate per user gives the chosen latest event, the play count
    and the latest ts, combined map-side before the shuffle."""
    staged = star.staging_events_from_log(log_events).where(F.col("user_id").isNotNull())
    order = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(star.latest_first_order(staged))])
    per_user = staged.groupBy("user_id").agg(
        F.min_by("page", order).alias("latest_page"), F.count(F.when(star.is_play(), 1)).alias("plays"),
        F.max("ts").alias("latest_ts"))
    dropped = per_user.where((F.col("plays") > 0) & (F.col("latest_page") != star.PLAY_PAGE))
    return dropped.select("user_id", "plays", "latest_ts", "latest_page")


def users_dropped_by_latest_event_job(spark, source_dir):
    return users_dropped_by_latest_event(read_source(spark, source_dir, "log_events"))


# -- catalogue matching ------------------------------------------------------------------------
def _chosen_song_records(song_records: DataFrame) -> DataFrame:
    """The record each song_id's dimension row comes from (rounding not yet applied)."""
    staged = star.staging_songs_from_records(song_records).where(F.col("song_id").isNotNull())
    return first_per_key(staged, ["song_id"], star.earliest_year_order(staged),
                         ["title", "artist_id", "year", "duration"])


MATCH_COUNTS_BY_ROUNDING_SQL = " UNION ALL ".join(f"""
SELECT * FROM (
  WITH chosen AS (SELECT song_id, title, artist_id, duration FROM song_records WHERE song_id IS NOT NULL
                  QUALIFY ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY year ASC NULLS LAST, src_file) = 1),
  arts AS (SELECT DISTINCT artist_id FROM song_records WHERE artist_id IS NOT NULL),
  cat AS (SELECT c.title, CAST({rule.format(x="c.duration")} AS INTEGER) AS d, c.song_id
          FROM chosen c JOIN arts USING (artist_id)),
  p AS (SELECT *, ROW_NUMBER() OVER () AS pid FROM log_events WHERE page = 'NextSong'),
  f AS (SELECT p.pid, cat.song_id FROM p LEFT JOIN cat
        ON cat.title = p.song AND cat.d = CAST({rule.format(x="p.length")} AS INTEGER))
  SELECT '{name}' AS rounding, COUNT(DISTINCT pid) AS plays, COUNT(song_id) AS matched_rows,
         COUNT(DISTINCT pid) FILTER (WHERE song_id IS NOT NULL) AS matched_plays FROM f)"""
    for name, rule in (("half_even", "{x}"), ("half_up", "round({x})"), ("truncate", "trunc({x})")))


def match_counts_by_rounding(log_events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Plays, matched fact rows and matched plays under each duration rounding rule.

    The log is read once: plays are counted by title and length under all rules together, and these counts,
    not the plays, are joined to the numbers of songs of that title and duration.
    """
    def lengths(column: str):
        return F.explode(F.array(*[F.struct(F.lit(r).alias("rounding"), whole_seconds(column, r).alias("seconds")) for r in ROUNDINGS]))

    artists = star.build_dim_artists(star.staging_songs_from_records(song_records)).select("artist_id")
    songs = _chosen_song_records(song_records).join(artists, "artist_id", "left_semi").select("title", lengths("duration").alias("d"))
    songs = songs.groupBy("d.rounding", "title", "d.seconds").agg(F.count(F.lit(1)).alias("songs"))
    plays = log_events.where(star.is_play()).select(F.col("song").alias("title"), lengths("length").alias("d"))
    plays = plays.groupBy("d.rounding", "title", "d.seconds").agg(F.count(F.lit(1)).alias("plays"))
    counts = plays.join(songs, ["rounding", "title", "seconds"], "left").groupBy("rounding").agg(
        F.sum("plays").alias("plays"), F.sum(F.col("plays") * F.col("songs")).alias("matched_rows"),
        F.sum(F.when(F.col("songs").isNotNull(), F.col("plays"))).alias("matched_plays"))
    rules = log_events.sparkSession.createDataFrame([(r,) for r in ROUNDINGS], "rounding string")  # also without any play
    return rules.join(counts, "rounding", "left").na.fill(0)


def match_counts_by_rounding_job(spark, source_dir):
    return match_counts_by_rounding(read_source(spark, source_dir, "log_events"),
                                    read_source(spark, source_dir, "song_records"))


AMBIGUOUS_SONG_MATCHES_SQL = star.STAR_SQL_CTES + """,
k AS (SELECT title, duration, COUNT(*) AS n FROM songs GROUP BY 1, 2 HAVING COUNT(*) >= 2),
p AS (SELECT song, CAST(length AS INTEGER) AS d, COUNT(*) AS plays FROM log_events
      WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY 1, 2)
SELECT k.title, k.duration, k.n AS songs, COALESCE(p.plays, 0) AS plays, k.n * COALESCE(p.plays, 0) AS fact_rows
FROM k LEFT JOIN p ON p.song = k.title AND p.d = k.duration
"""


def ambiguous_song_matches(songs: DataFrame, log_events: DataFrame) -> DataFrame:
    """(title, duration) pairs held by several songs, with the plays that fan out over them.

    Plays are counted per (title, whole-second length) before the join, so the join
    sees one row per key instead of one per play.
    """
    shared = songs.groupBy("title", "duration").agg(F.count(F.lit(1)).alias("songs")).where(F.col("songs") >= 2)
    plays = (log_events.where(star.is_play() & F.col("song").isNotNull() & F.col("length").isNotNull())
             .groupBy(F.col("song").alias("title"), whole_seconds("length").alias("duration"))
             .agg(F.count(F.lit(1)).alias("plays")))
    out = shared.join(plays, ["title", "duration"], "left")
    return out.select("title", "duration", "songs", F.coalesce("plays", F.lit(0)).alias("plays"),
                      (F.col("songs") * F.coalesce("plays", F.lit(0))).alias("fact_rows"))


def ambiguous_song_matches_job(spark, source_dir):
    songs = star.build_dim_songs(star.staging_songs_from_records(read_source(spark, source_dir, "song_records")))
    return ambiguous_song_matches(songs, read_source(spark, source_dir, "log_events"))


def _normalized_title(c):
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def unmatched_play_titles(log_events: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Played titles with no catalogue match; near_match when case and outer blanks explain it."""
    plays = star.staging_events_from_log(log_events, keep=()).where(star.is_play())
    matched = star.match_plays(plays, star.song_catalogue(songs, artists))
    unmatched = matched.where(F.col("song_id").isNull())
    per_title = unmatched.groupBy("song").agg(F.count(F.lit(1)).alias("plays"),
                                              F.countDistinct("user_id").alias("users"))
    norms = songs.select(_normalized_title(F.col("title")).alias("_norm")).where(F.col("_norm").isNotNull()).distinct()
    flagged = per_title.withColumn("_norm", _normalized_title(F.col("song"))).join(
        norms.withColumn("_hit", F.lit(True)), "_norm", "left")
    return flagged.select("song", "plays", "users", F.coalesce("_hit", F.lit(False)).alias("near_match"))


def unmatched_play_titles_job(spark, source_dir):
    staged = star.staging_songs_from_records(read_source(spark, source_dir, "song_records"))
    return unmatched_play_titles(read_source(spark, source_dir, "log_events"),
                                 star.build_dim_songs(staged), star.build_dim_artists(staged))


# -- fact maintenance ---------------------------------------------------------------------------
ASSIGN_SONGPLAY_IDS_SQL = star.STAR_SQL_CTES + """
SELECT ROW_NUMBER() OVER (ORDER BY src_file, src_line, song_id NULLS FIRST) AS songplay_id,
       src_file, src_line, song_id
FROM songplays
"""


def assign_songplay_ids(fact: DataFrame) -> DataFrame:
    """Dense 1..N ids ordered by source line then song_id (NULL first), repeatable."""
    order = [F.col("src_file").asc(), F.col("src_line").asc(), F.col("song_id").asc_nulls_first()]
    return with_dense_ids(fact.drop("songplay_id"), "songplay_id", order)


def assign_songplay_ids_job(spark, source_dir):
    wh = Warehouse(spark, new_workspace(spark, "assign_songplay_ids"))
    log_events = read_source(spark, source_dir, "log_events")
    staged = star.staging_songs_from_records(read_source(spark, source_dir, "song_records"))
    wh.write_many({"songs": star.build_dim_songs(staged), "artists": star.build_dim_artists(staged)})
    fact = star.build_fact_songplays(star.staging_events_from_log(log_events), wh.read("songs"), wh.read("artists"),
                                     keep=("src_file", "src_line"))
    wh.write("songplays", assign_songplay_ids(fact))
    return wh.read("songplays").select("songplay_id", "src_file", "src_line", "song_id")


PARTITION_SONGPLAYS_BY_MONTH_SQL = star.STAR_SQL_CTES + """
SELECT CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month, COUNT(*) AS rows
FROM songplays GROUP BY 1, 2
"""


def partition_songplays_by_month_job(spark, source_dir):
    """Write the fact partitioned by (year, month) of start_time; rows per partition."""
    wh = Warehouse(spark, new_workspace(spark, "partition_songplays_by_month"))
    log_events = read_source(spark, source_dir, "log_events")
    staged = star.staging_songs_from_records(read_source(spark, source_dir, "song_records"))
    wh.write_many({"songs": star.build_dim_songs(staged), "artists": star.build_dim_artists(staged)})
    fact = star.build_fact_songplays(star.staging_events_from_log(log_events), wh.read("songs"), wh.read("artists"))
    fact = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    # Cluster rows by month so each task writes few partition folders; adaptive execution splits a large month.
    wh.write("songplays", fact.hint("rebalance", "year", "month"), partition_by=["year", "month"])
    return wh.read("songplays").groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


# -- catalogue reviews -------------------------------------------------------------------------
SONG_CATALOG_CONFLICTS_SQL = """
SELECT song_id, COUNT(*) AS records, COUNT(DISTINCT title) AS titles, COUNT(DISTINCT artist_id) AS artists,
       COUNT(DISTINCT duration) AS durations, MIN(year) AS min_year, MAX(year) AS max_year,
       COUNT(*) FILTER (WHERE year IS NULL) AS null_years
FROM song_records GROUP BY song_id
HAVING COUNT(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
                       title, duration, year)) >= 2
"""


def song_catalog_conflicts(song_records: DataFrame) -> DataFrame:
    content = [c for c in song_records.columns if c != "src_file"]
    per_version = song_records.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    return per_version.groupBy("song_id").agg(
        F.sum("_n").alias("records"), F.countDistinct("title").alias("titles"),
        F.countDistinct("artist_id").alias("artists"), F.countDistinct("duration").alias("durations"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.sum(F.when(F.col("year").isNull(), F.col("_n")).otherwise(0)).alias("null_years"),
        F.count(F.lit(1)).alias("_versions"),
    ).where(F.col("_versions") >= 2).drop("_versions")


def song_catalog_conflicts_job(spark, source_dir):
    return song_catalog_conflicts(read_source(spark, source_dir, "song_records"))


ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, list_sort(list(DISTINCT artist_name)) AS names, COUNT(*) AS records,
       COUNT(DISTINCT song_id) AS songs
FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING COUNT(DISTINCT artist_name) >= 2
"""


def artist_name_variants(song_records: DataFrame) -> DataFrame:
    out = song_records.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        F.array_sort(F.collect_set("artist_name")).alias("names"), F.count(F.lit(1)).alias("records"),
        F.countDistinct("song_id").alias("songs"))
    return out.where(F.size("names") >= 2)


def artist_name_variants_job(spark, source_dir):
    return artist_name_variants(read_source(spark, source_dir, "song_records"))
