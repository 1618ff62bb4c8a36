"""The star schema: staging tables, four dimensions and the songplays fact.

Semantics kept from the warehouse job this library replaces:

* dimensions keep one row per natural key: songs and artists from the record with the
  lowest ``year`` (0 is an ordinary year below every real one, NULL ranks last);
  users from the latest event by ``ts``, and only if that event is a song play;
* ``time`` holds every distinct event timestamp of all events, not only plays;
* a play matches a song on exact title and whole-second duration, never on the artist
  name, so one play can yield several fact rows; an unmatched play keeps one row with
  NULL song and artist ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge import schemas
from starforge.functions import calendar_columns, epoch_ms_to_timestamp, whole_seconds
from starforge.operators import enforce_not_null, fail_when, first_per_key, left_lookup, with_unique_ids
from starforge.operators.parallelism import keep_together

PLAY_PAGE = "NextSong"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

STAGING_EVENT_NAMES = [n for n, _ in schemas.STAGING_EVENT_COLUMNS]
STAGING_SONG_NAMES = [n for n, _ in schemas.STAGING_SONG_COLUMNS]


def is_play(page: str = "page"):
    return F.col(page) == F.lit(PLAY_PAGE)


# -- staging ---------------------------------------------------------------------------
def staging_events_from_log(log_events: DataFrame, keep: tuple[str, ...] = ("src_file", "src_line")) -> DataFrame:
    """Typed log rows in staging column order (``user_id`` as INT), plus provenance columns."""
    cols = [F.col(n).cast(t).alias(n) for n, t in schemas.STAGING_EVENT_COLUMNS]
    return log_events.select(*cols, *[c for c in keep if c in log_events.columns])


def staging_songs_from_records(records: DataFrame, keep: tuple[str, ...] = ("src_file",)) -> DataFrame:
    cols = [F.col(n).cast(t).alias(n) for n, t in schemas.STAGING_SONG_COLUMNS]
    return records.select(*cols, *[c for c in keep if c in records.columns])


def earliest_year_order(df: DataFrame):
    """Lowest year first (NULL last); ties go to the record from the lowest source file
    (then the lowest staging id), so every job chooses the same record."""
    order = [F.col("year").isNull(), F.col("year")]
    order += [F.col(tie) for tie in ("src_file", "staging_songs_id") if tie in df.columns]
    return order


# -- dimensions ------------------------------------------------------------------------
# The dimensions in DuckDB SQL over the input tables, with the same tie-breaks.
BUILD_DIM_ARTISTS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
       artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY artist_id ORDER BY year ASC NULLS LAST, src_file) = 1
"""

BUILD_DIM_SONGS_SQL = """
SELECT song_id, title, artist_id, year, CAST(duration AS INTEGER) AS duration
FROM song_records WHERE song_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY song_id ORDER BY year ASC NULLS LAST, src_file) = 1
"""

BUILD_DIM_USERS_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level FROM (
  SELECT * FROM log_events WHERE user_id IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, src_file, src_line) = 1)
WHERE page = 'NextSong'
"""

BUILD_DIM_USERS_FROM_PLAYS_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, first_name, last_name, gender, level
FROM log_events WHERE user_id IS NOT NULL AND page = 'NextSong'
QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, src_file, src_line) = 1
"""


def build_dim_artists(staging_songs: DataFrame) -> DataFrame:
    """One row per non-NULL artist_id, taken from its lowest-year record."""
    src = staging_songs.where(F.col("artist_id").isNotNull())
    chosen = first_per_key(src, ["artist_id"], earliest_year_order(src),
                           ["artist_name", "artist_location", "artist_latitude", "artist_longitude"])
    return chosen.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def build_dim_songs(staging_songs: DataFrame, rounding: str = "half_even") -> DataFrame:
    """One row per non-NULL song_id from its lowest-year record; duration in whole seconds."""
    src = staging_songs.where(F.col("song_id").isNotNull())
    chosen = first_per_key(src, ["song_id"], earliest_year_order(src), ["title", "artist_id", "year", "duration"])
    chosen = enforce_not_null(chosen, ["artist_id"], "songs")
    return chosen.select("song_id", "title", "artist_id", "year",
                         whole_seconds("duration", rounding).alias("duration"))


def latest_first_order(df: DataFrame) -> list:
    """Sort order putting a user's latest event first (greatest ts, NULL ts latest); ties
    on ts go to the earliest source line, so every job chooses the same row."""
    order = [F.col("ts").isNotNull(), -F.col("ts")]
    return order + [F.col(tie) for tie in ("src_file", "src_line", "staging_events_id") if tie in df.columns]


def latest_event_per_user(staging_events: DataFrame, plays_only: bool = False) -> DataFrame:
    """Each user's latest event: user_id, ts, page and details."""
    src = staging_events.where(F.col("user_id").isNotNull())
    if plays_only:
        src = src.where(is_play())
    return first_per_key(src, ["user_id"], latest_first_order(src),
                         ["ts", "page", "first_name", "last_name", "gender", "level"])


def users_from_latest(latest: DataFrame) -> DataFrame:
    return latest.where(is_play()).select(
        F.col("user_id").cast("int").alias("user_id"), "first_name", "last_name", "gender", "level")


def build_dim_users(staging_events: DataFrame, rank_over: str = "all_events") -> DataFrame:
    """Users from their latest event, kept only when it is a play (``rank_over='all_events'``),
    or from their latest play (``rank_over='plays'``), so every playing user is present."""
    if rank_over not in ("all_events", "plays"):
        raise ValueError("rank_over must be 'all_events' or 'plays'")
    return users_from_latest(latest_event_per_user(staging_events, plays_only=rank_over == "plays"))


def time_rows(ts_values: DataFrame) -> DataFrame:
    """Calendar rows for a column ``ts`` of distinct epoch-millisecond values."""
    t = epoch_ms_to_timestamp("ts")
    return ts_values.select(t.alias("start_time")).select("start_time", *calendar_columns("start_time"))


BUILD_DIM_TIME_SQL = """
SELECT t AS start_time, CAST(hour(t) AS INT) AS hour, CAST(day(t) AS INT) AS day, CAST(week(t) AS INT) AS week,
       CAST(month(t) AS INT) AS month, CAST(year(t) AS INT) AS year, CAST(dayofweek(t) AS INT) AS weekday
FROM (SELECT DISTINCT make_timestamp(ts * 1000) AS t FROM log_events WHERE ts IS NOT NULL)
"""


def build_dim_time(staging_events: DataFrame) -> DataFrame:
    """Every distinct event timestamp (deduplicated before deriving its calendar parts)."""
    return time_rows(staging_events.select("ts").where(F.col("ts").isNotNull()).distinct())


# The star tables as DuckDB common table expressions over the input tables (fact ids aside).
STAR_SQL_CTES = f"""
WITH songs AS ({BUILD_DIM_SONGS_SQL}),
artists AS ({BUILD_DIM_ARTISTS_SQL}),
users AS ({BUILD_DIM_USERS_SQL}),
time AS ({BUILD_DIM_TIME_SQL}),
catalogue AS (SELECT s.title, s.duration, s.song_id, s.artist_id FROM songs s JOIN artists a USING (artist_id)),
songplays AS (
  SELECT make_timestamp(p.ts * 1000) AS start_time, CAST(p.user_id AS INTEGER) AS user_id, p.level,
         c.song_id, c.artist_id, CAST(p.session_id AS INTEGER) AS session_id, p.location, p.user_agent,
         p.src_file, p.src_line
  FROM (SELECT * FROM log_events WHERE page = 'NextSong') p
  LEFT JOIN catalogue c ON c.title = p.song AND c.duration = CAST(p.length AS INTEGER))
"""


# -- fact ------------------------------------------------------------------------------
def song_catalogue(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs whose artist is in ``artists``: the lookup side of the fact.

    An inner join on artist_id, as the warehouse query wrote it: with unique artists
    it is an existence test, while duplicated artists (after append-mode reruns)
    multiply matches exactly as the original did.
    """
    return (songs.join(artists.select("artist_id").where(F.col("artist_id").isNotNull()), "artist_id")
            .select(F.col("title").alias("_title"), F.col("duration").alias("_duration"), "song_id", "artist_id"))


def match_plays(plays: DataFrame, catalogue: DataFrame, rounding: str = "half_even",
                max_broadcast_bytes: int | None = None) -> DataFrame:
    """Plays left-joined to the catalogue on exact title and whole-second length."""
    keyed = plays.withColumn("_len", whole_seconds("length", rounding))
    kwargs = {} if max_broadcast_bytes is None else {"max_broadcast_bytes": max_broadcast_bytes}
    return left_lookup(keyed, catalogue, ["song", "_len"], ["_title", "_duration"], **kwargs).drop(
        "_len", "_title", "_duration")


def fact_rows(matched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns of matched plays; a NULL user or out-of-range session fails the write."""
    checked = enforce_not_null(matched, ["user_id"], "songplays")
    checked = fail_when(checked, "session_id",
                        (F.col("session_id") < INT_MIN) | (F.col("session_id") > INT_MAX),
                        "songplays.session_id is outside INT range")
    return checked.select(
        epoch_ms_to_timestamp("ts").alias("start_time"), F.col("user_id").cast("int").alias("user_id"),
        "level", "song_id", "artist_id", F.col("session_id").cast("int").alias("session_id"),
        "location", "user_agent", *keep)


def build_fact_songplays(staging_events: DataFrame, songs: DataFrame, artists: DataFrame,
                         rounding: str = "half_even", keep: tuple[str, ...] = (),
                         id_start: int = 1, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Every play with its matching songs; ``songplay_id`` is unique (write before reuse).

    The events are scanned once: the play filter reaches the scan and the catalogue
    lookup is a single left join, rather than an inner match joined back by staging id.
    """
    return fact_from_catalogue(staging_events, song_catalogue(songs, artists), rounding, keep, id_start, max_broadcast_bytes)


def fact_from_catalogue(staging_events: DataFrame, catalogue: DataFrame, rounding: str = "half_even", keep: tuple[str, ...] = (),
                        id_start: int = 1, max_broadcast_bytes: int | None = None, stored_by: str | None = None) -> DataFrame:
    """``build_fact_songplays`` with the catalogue (see ``song_catalogue``) at hand. ``stored_by`` names the one of the
    columns to ``keep`` that the fact will be partitioned by."""
    matched = match_plays(staging_events.where(is_play()), catalogue, rounding, max_broadcast_bytes)
    fact = fact_rows(matched, keep)
    if stored_by is not None:
        fact = keep_together(fact, stored_by)
    fact = with_unique_ids(fact, "songplay_id", id_start)
    return fact.select("songplay_id", *[c for c in fact.columns if c != "songplay_id"])
