"""Load jobs over raw inputs: log lines, song records, tickets; profiles and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starforge.config import new_workspace
from starforge.plans.etl import run_star_etl, table_counts
from starforge.sources import log_lines, song_files, tickets
from starforge.sources.tables import read_source
from starforge.store import Warehouse


def _lines(spark, source_dir):
    return read_source(spark, source_dir, "log_json")


def _paths(spark, source_dir):
    return log_lines.read_path_map(read_source(spark, source_dir, "log_paths"))


# -- log lines -------------------------------------------------------------------------------
def load_log_events_from_files(spark: SparkSession, prefix: str, path_map: DataFrame, wh: Warehouse | None = None) -> DataFrame:
    """Strict load of every JSON log file under ``prefix``; returns the written staging table."""
    wh = wh or Warehouse(spark, new_workspace(spark, "load_log_events"))
    log_lines.load_log_lines(wh, log_lines.read_text_lines(spark, prefix), log_lines.read_path_map(path_map))
    return wh.read("staging_events")


def load_staging(wh: Warehouse, log_prefix: str, path_map: DataFrame | str, song_prefix: str,
                 mode: str = "overwrite") -> None:
    """Stage raw files: every JSON log file under ``log_prefix`` through the path map (a table or
    the path of a JSONPaths file), and every song JSON file under ``song_prefix`` by field name.
    One bad line or record fails the load, and neither table changes."""
    spark = wh.spark
    paths = log_lines.read_paths_file(spark, path_map) if isinstance(path_map, str) else log_lines.read_path_map(path_map)
    events = log_lines.strict_log_rows(wh, log_lines.read_text_lines(spark, log_prefix), paths, mode=mode)
    songs = song_files.strict_song_rows(wh, song_files.read_song_files(spark, song_prefix), mode=mode)
    wh.write_many({"staging_events": events, "staging_songs": songs}, mode=mode)


def run_star_etl_from_files(wh: Warehouse, log_prefix: str, path_map: DataFrame | str, song_prefix: str) -> DataFrame:
    """Raw files to the whole star in one call; returns the songplays written."""
    load_staging(wh, log_prefix, path_map, song_prefix)
    run_star_etl(wh)
    return wh.read("songplays")


def quarantine_load(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    wh = Warehouse(spark, new_workspace(spark, name))
    log_lines.load_log_lines_quarantine(wh, _lines(spark, source_dir), _paths(spark, source_dir))
    return wh


def load_log_events_quarantine_job(spark, source_dir):
    return quarantine_load(spark, source_dir, "load_log_events_quarantine").read("staging_events")


def quarantine_bad_log_lines_job(spark, source_dir):
    return quarantine_load(spark, source_dir, "quarantine_bad_log_lines").read("log_quarantine")


def profile_log_json_job(spark, source_dir):
    return log_lines.profile_json_lines(_lines(spark, source_dir))


# -- song records -----------------------------------------------------------------------------
def load_song_records_from_files(spark: SparkSession, prefix: str, wh: Warehouse | None = None) -> DataFrame:
    """Strict load of every song JSON file under ``prefix``; returns the written staging table."""
    wh = wh or Warehouse(spark, new_workspace(spark, "load_song_records"))
    song_files.stage_song_records(wh, song_files.read_song_files(spark, prefix).drop("src_file"))
    return wh.read("staging_songs")


def quarantine_bad_song_records_job(spark, source_dir):
    wh = Warehouse(spark, new_workspace(spark, "quarantine_bad_song_records"))
    song_files.load_song_records_quarantine(wh, read_source(spark, source_dir, "song_records"))
    return wh.read("song_quarantine")


# -- tickets -------------------------------------------------------------------------------------
def load_ticket_files(spark: SparkSession, prefix: str, table: str = "sporting_event_ticket",
                      wh: Warehouse | None = None) -> DataFrame:
    """Strict load of every ticket file whose name starts with ``prefix``."""
    wh = wh or Warehouse(spark, new_workspace(spark, f"load_{table}"))
    tickets.load_tickets(wh, tickets.read_ticket_files(spark, prefix), table)
    return wh.read(table)


def load_ticket_file_single(spark: SparkSession, path: str, partitions: int | None = None,
                            table: str = "sporting_event_ticket_full") -> DataFrame:
    """Strict load of one (non-splittable) gzip file: one task decompresses it, then the
    lines are spread over ``partitions`` tasks for parsing and writing."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    wh = Warehouse(spark, new_workspace(spark, f"load_{table}"))
    lines = tickets.read_ticket_files(spark, path).repartition(n)
    tickets.load_tickets(wh, lines, table)
    return wh.read(table)


def load_ticket_lines_with_sequence(spark: SparkSession, lines: DataFrame) -> DataFrame:
    wh = Warehouse(spark, new_workspace(spark, "fill_ticket_ids"))
    tickets.load_tickets_with_sequence(wh, lines)
    return wh.read("sporting_event_ticket")


def ticket_quarantine_load(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    wh = Warehouse(spark, new_workspace(spark, name))
    tickets.load_tickets_quarantine(wh, read_source(spark, source_dir, "ticket_lines"))
    return wh


def load_tickets_quarantine_job(spark, source_dir):
    return ticket_quarantine_load(spark, source_dir, "load_tickets_quarantine").read("sporting_event_ticket")


def ticket_sales_by_event_job(spark, source_dir):
    good, _ = tickets.split_ticket_lines(read_source(spark, source_dir, "ticket_lines"))
    return tickets.ticket_sales_by_event(good)


# -- reconciliation ------------------------------------------------------------------------------
def reconcile(source: str, lines: DataFrame, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per file: delivered lines, loaded rows and rejected lines, and whether they agree."""
    def per_file(df, name):
        return df.groupBy("src_file").agg(F.count(F.lit(1)).alias(name))

    out = (per_file(lines, "source_lines").join(per_file(loaded, "loaded_rows"), "src_file", "full")
           .join(per_file(rejected, "rejected_rows"), "src_file", "full"))
    out = out.select(F.lit(source).alias("source"), "src_file",
                     *[F.coalesce(c, F.lit(0)).alias(c) for c in ("source_lines", "loaded_rows", "rejected_rows")])
    return out.withColumn("ok", (F.col("rejected_rows") == 0) & (F.col("source_lines") == F.col("loaded_rows")))


def reconcile_load_counts_job(spark, source_dir):
    logs = quarantine_load(spark, source_dir, "reconcile_logs")
    tix = ticket_quarantine_load(spark, source_dir, "reconcile_tickets")
    return reconcile("log_json", _lines(spark, source_dir), logs.read("staging_events"), logs.read("log_quarantine")) \
        .unionByName(reconcile("ticket_lines", read_source(spark, source_dir, "ticket_lines"),
                               tix.read("sporting_event_ticket"), tix.read("ticket_quarantine")))


# -- star load from raw inputs -------------------------------------------------------------------
def run_star_etl_from_raw(wh: Warehouse, lines: DataFrame, paths: list[str], song_records: DataFrame) -> DataFrame:
    """Quarantining loads of log lines and song records, then the star built from what
    they accepted; (table_name, rows) including both quarantines."""
    log_lines.load_log_lines_quarantine(wh, lines, paths, table="raw_events")
    song_files.load_song_records_quarantine(wh, song_records, table="raw_songs")
    run_star_etl(wh, wh.read("raw_events"), wh.read("raw_songs"))
    return table_counts(wh, ["staging_events", "staging_songs", "log_quarantine", "song_quarantine",
                             "artists", "users", "songs", "time", "songplays"])


def run_star_etl_from_raw_job(spark, source_dir):
    wh = Warehouse(spark, new_workspace(spark, "run_star_etl_from_raw"))
    counts = run_star_etl_from_raw(wh, _lines(spark, source_dir), _paths(spark, source_dir),
                                   read_source(spark, source_dir, "song_records"))
    return spark.createDataFrame(counts.collect(), counts.schema)
