"""The star load: stage events and songs, then fill artists, users, songs, time and
songplays in that order.

A table changes only when its new rows are complete (see ``store.Warehouse``), and keeps the
``run_id`` that wrote it. Running again with the same ``run_id`` skips tables that already finished, so a
load stopped after, or during, any write is restarted without emptying or doubling a table.

Log rows and songplays are stored by the log file that they came from, if it is known. Single files can then
be loaded again, or rows deleted from them, while all others stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge import schemas
from starforge.config import DEFAULT_BROADCAST_BYTES, apply_recommended_settings, new_workspace
from starforge.operators import measure_bytes, with_unique_ids
from starforge.operators.parallelism import spread
from starforge.plans import star
from starforge.sources.tables import read_source
from starforge.store import Warehouse, next_id

STAR_TABLES = ["staging_events", "staging_songs", "artists", "users", "songs", "time", "songplays"]


# What a table's files are arranged by. staging_events shows the log file as a column of its own, songplays does not.
FILE_COLUMNS = {"staging_events": "src_file", "songplays": "_src_file", "staging_songs": "_delivery"}
FIRST_DELIVERY = "first"


def run_star_etl(wh: Warehouse, log_events: DataFrame | None = None, song_records: DataFrame | None = None, mode: str = "overwrite",
                 rounding: str = "half_even", run_id: str | None = None,
                 on_table_written: Callable[[str], None] | None = None,
                 before_write: Callable[[str, DataFrame], DataFrame] | None = None,
                 users_rank_over: str = "all_events") -> DataFrame:
    """Load the star from typed event rows and song records; return (table_name, rows).
    Without these, the star is built from the staging tables as loaded earlier.

    ``mode='overwrite'`` replaces each table (the documented reset-then-load);
    ``mode='append'`` adds to it, reproducing what a rerun without a reset does.
    ``on_table_written`` is called after each table is written and ``before_write`` may
    wrap each table's DataFrame before it is written (for checks or monitoring).
    """
    spark = wh.spark
    apply_recommended_settings(spark)

    def start(table: str, column: str) -> int:
        return next_id(wh, table, column) if mode == "append" else 1

    def step(table: str, build: Callable[[], DataFrame]) -> None:
        if run_id is not None and wh.loaded_by(table) == run_id:
            return
        df = build()
        if before_write is not None:
            df = before_write(table, df)
        by_file = FILE_COLUMNS.get(table)
        wh.write(table, df, mode=mode, run=run_id, partition_by=[by_file] if by_file in df.columns else None)
        if on_table_written is not None:
            on_table_written(table)

    def staged_events() -> DataFrame:
        ev = with_unique_ids(spread(star.staging_events_from_log(log_events), "src_file"), "staging_events_id",
                             start("staging_events", "staging_events_id"))
        return ev.select("staging_events_id", *[c for c in ev.columns if c != "staging_events_id"])

    if log_events is not None:
        step("staging_events", staged_events)
    if song_records is not None:
        step("staging_songs", lambda: with_unique_ids(
            star.staging_songs_from_records(song_records), "staging_songs_id",
            start("staging_songs", "staging_songs_id")).select(
                "staging_songs_id", *star.STAGING_SONG_NAMES, *[c for c in ("src_file",) if c in song_records.columns],
                F.lit(FIRST_DELIVERY).alias("_delivery")))
    step("artists", lambda: star.build_dim_artists(wh.read("staging_songs")))
    step("users", lambda: star.build_dim_users(wh.read("staging_events"), users_rank_over))
    step("songs", lambda: star.build_dim_songs(wh.read("staging_songs"), rounding))
    step("time", lambda: star.build_dim_time(wh.read("staging_events")))
    step("songplays", lambda: songplays_by_file(wh, wh.read("staging_events"), rounding, start("songplays", "songplay_id")))
    return table_counts(wh, STAR_TABLES)


CATALOGUE = "song_catalogue"


def stored_catalogue(wh: Warehouse, max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """What plays are matched against. A catalogue too large to broadcast is kept in buckets of its join key: every
    load until the next song delivery then joins it as it lies there, and shuffles only its own plays."""
    source = f"{wh.version('songs')} {wh.version('artists')}"
    if wh.get_property(CATALOGUE, "made_from") == source:
        return wh.read(CATALOGUE).withColumnsRenamed({"title": "_title", "duration": "_duration"})
    catalogue = star.song_catalogue(wh.read("songs"), wh.read("artists"))
    if measure_bytes(catalogue) <= max_broadcast_bytes:
        return catalogue
    buckets = int(wh.spark.conf.get("spark.sql.shuffle.partitions"))
    wh.write(CATALOGUE, catalogue.withColumnsRenamed({"_title": "title", "_duration": "duration"}).repartition(buckets, "title", "duration"),
             bucket_by=(buckets, ["title", "duration"]))
    wh.set_property(CATALOGUE, "made_from", source)
    return stored_catalogue(wh, max_broadcast_bytes)


def songplays_by_file(wh: Warehouse, events: DataFrame, rounding: str = "half_even", id_start: int = 1,
                      max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Songplays of ``events`` against the songs and artists of ``wh``, with the log file that they are stored by."""
    keep = ("src_file",) if "src_file" in events.columns else ()
    fact = star.fact_from_catalogue(events, stored_catalogue(wh, max_broadcast_bytes), rounding, keep, id_start, max_broadcast_bytes,
                                    stored_by=keep[0] if keep else None)
    return fact.withColumnRenamed("src_file", "_src_file")


STAR_SCHEMAS = {
    "staging_events": schemas.STAGING_EVENTS, "staging_songs": schemas.STAGING_SONGS, "artists": schemas.ARTISTS,
    "users": schemas.USERS, "songs": schemas.SONGS, "time": schemas.TIME, "songplays": schemas.SONGPLAYS,
}


def reset_star(wh: Warehouse) -> None:
    """Drop the seven star tables (the fact first), then create them empty."""
    for table in reversed(STAR_TABLES):
        wh.drop(table)
    for table in STAR_TABLES:
        wh.create(table, STAR_SCHEMAS[table])


def table_counts(wh: Warehouse, tables: list[str]) -> DataFrame:
    """(table_name, rows) for the given tables, counted on the cluster in one job."""
    frames = [wh.read(t).select(F.lit(t).alias("table_name")) for t in tables]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    counted = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    order = wh.spark.createDataFrame([(t, i) for i, t in enumerate(tables)], "table_name string, _pos int")
    return counted.join(F.broadcast(order), "table_name", "right").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "_pos").orderBy("_pos").drop("_pos")


# -- jobs over the input folder ------------------------------------------------------------
def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "log_events"), read_source(spark, source_dir, "song_records")


def build_star_tables(wh: Warehouse, log_events: DataFrame, song_records: DataFrame,
                      tables: tuple[str, ...] = ("artists", "users", "songs", "time", "songplays"),
                      rounding: str = "half_even") -> None:
    """Write only the requested star tables, straight from the inputs (no staging copy).

    The rows are those ``run_star_etl`` writes; songs and artists come first
    because the fact matches against the written tables.
    """
    events = star.staging_events_from_log(log_events)
    songs_src = star.staging_songs_from_records(song_records)
    catalogue = {t: f for t, f in (("songs", star.build_dim_songs(songs_src, rounding)),
                                   ("artists", star.build_dim_artists(songs_src)))
                 if t in tables or "songplays" in tables}
    others = {}
    if "users" in tables:
        others["users"] = star.build_dim_users(events)
    if "time" in tables:
        others["time"] = star.build_dim_time(events)
    wh.write_many({**catalogue, **others})
    if "songplays" in tables:
        wh.write("songplays", star.build_fact_songplays(events, wh.read("songs"), wh.read("artists"), rounding))


def star_warehouse(spark: SparkSession, source_dir: str, name: str = "star",
                   tables: tuple[str, ...] = ("artists", "users", "songs", "time", "songplays")) -> Warehouse:
    """Write the requested star tables for ``source_dir`` into a fresh workspace."""
    wh = Warehouse(spark, new_workspace(spark, name))
    build_star_tables(wh, *_inputs(spark, source_dir), tables=tables)
    return wh


RUN_STAR_ETL_SQL = star.STAR_SQL_CTES + """
SELECT 'staging_events' AS table_name, COUNT(*) AS rows FROM log_events
UNION ALL SELECT 'staging_songs', COUNT(*) FROM song_records
UNION ALL SELECT 'artists', COUNT(*) FROM artists
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'songs', COUNT(*) FROM songs
UNION ALL SELECT 'time', COUNT(*) FROM time
UNION ALL SELECT 'songplays', COUNT(*) FROM songplays
"""

RERUN_STAR_ETL_APPEND_SQL = f"""
WITH counts AS ({RUN_STAR_ETL_SQL}),
fact AS ({star.STAR_SQL_CTES} SELECT COUNT(song_id) AS matched, COUNT(*) - COUNT(song_id) AS unmatched FROM songplays)
SELECT table_name, rows AS rows_first,
       CASE WHEN table_name = 'songplays' THEN rows + 8 * fact.matched + 2 * fact.unmatched ELSE 2 * rows END
         AS rows_second
FROM counts, fact
"""


def run_star_etl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, new_workspace(spark, "run_star_etl"))
    log_events, song_records = _inputs(spark, source_dir)
    counts = run_star_etl(wh, log_events, song_records)
    return spark.createDataFrame(counts.collect(), counts.schema)


def rerun_star_etl_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the load twice in append mode from empty tables; counts after each run."""
    wh = Warehouse(spark, new_workspace(spark, "rerun_star_etl_append"))
    log_events, song_records = _inputs(spark, source_dir)
    first = run_star_etl(wh, log_events, song_records, mode="append").collect()
    second = run_star_etl(wh, log_events, song_records, mode="append").collect()
    rows = [(a.table_name, a.rows, b.rows) for a, b in zip(first, second)]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint")


def _build_single(spark: SparkSession, source_dir: str, table: str, build) -> DataFrame:
    wh = Warehouse(spark, new_workspace(spark, f"build_{table}"))
    wh.write(table, build(*_inputs(spark, source_dir)))
    return wh.read(table)


def build_dim_artists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_single(spark, source_dir, "artists",
                         lambda ev, so: star.build_dim_artists(star.staging_songs_from_records(so)))


def build_dim_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_single(spark, source_dir, "songs",
                         lambda ev, so: star.build_dim_songs(star.staging_songs_from_records(so)))


def build_dim_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_single(spark, source_dir, "users",
                         lambda ev, so: star.build_dim_users(star.staging_events_from_log(ev)))


def build_dim_users_from_plays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_single(spark, source_dir, "users",
                         lambda ev, so: star.build_dim_users(star.staging_events_from_log(ev), "plays"))


def build_dim_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _build_single(spark, source_dir, "time",
                         lambda ev, so: star.build_dim_time(star.staging_events_from_log(ev)))


def build_fact_songplays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write songs and artists, then the fact matched against those written tables."""
    wh = Warehouse(spark, new_workspace(spark, "build_fact_songplays"))
    log_events, song_records = _inputs(spark, source_dir)
    staged_songs = star.staging_songs_from_records(song_records)
    wh.write_many({"songs": star.build_dim_songs(staged_songs), "artists": star.build_dim_artists(staged_songs)})
    fact = star.build_fact_songplays(star.staging_events_from_log(log_events), wh.read("songs"), wh.read("artists"))
    wh.write("songplays", fact)
    return wh.read("songplays")
