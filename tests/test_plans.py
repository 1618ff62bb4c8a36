"""Physical-plan checks: the plans should keep the shapes they were designed for."""

import contextlib
import io
import re

from starforge.plans import activity, history, star
from starforge.sources.tables import read_source


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scans_of(text: str, table: str) -> int:
    return len(re.findall(rf"Scan parquet .*\n(?:.*\n){{0,3}}.*Location: .*{table}\.parquet", text))


def test_fact_scans_events_once_and_broadcasts_the_catalogue(spark, sf001):
    events = star.staging_events_from_log(read_source(spark, sf001, "log_events"))
    staged = star.staging_songs_from_records(read_source(spark, sf001, "song_records"))
    fact = star.build_fact_songplays(events, star.build_dim_songs(staged), star.build_dim_artists(staged))
    text = plan(fact)
    assert scans_of(text, "log_events") == 1
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    assert "EvalPython" not in text
    events_scan = text[text.index("log_events.parquet") - 600:text.index("log_events.parquet") + 600]
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in events_scan
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text[text.index("log_events.parquet"):]).group(1)
    assert "auth" not in read_schema and "method" not in read_schema


def test_users_reduce_each_key_before_the_shuffle(spark, sf001):
    events = star.staging_events_from_log(read_source(spark, sf001, "log_events"))
    text = plan(star.build_dim_users(events))
    # Node ids count up from the scan, so the partial aggregate must come before the shuffle.
    partial = int(re.search(r"\((\d+)\) \w*Aggregate\n(?:.*\n){1,3}Functions \[\d+\]: \[partial_min_by", text).group(1))
    exchange = int(re.search(r"\((\d+)\) Exchange", text).group(1))
    assert partial < exchange
    assert "PushedFilters: [IsNotNull(user_id)]" in text
    assert "Window" not in text


def test_top_titles_per_day_limits_each_group(spark, sf001):
    text = plan(activity.top_songs_per_day(read_source(spark, sf001, "log_events")))
    assert "WindowGroupLimit" in text
    assert "partial_count" in text


def test_level_history_windows_are_partitioned(spark, sf001):
    text = plan(history.user_level_history(read_source(spark, sf001, "log_events")))
    # Arguments of a Window node end with its partition keys and its ordering.
    windows = re.findall(r"\(\d+\) Window\nInput \[\d+\]: .*\nArguments: (.*)", text)
    partitions = [re.search(r"\], \[([^\[\]]*)\], \[[^\[\]]*\]$", w).group(1) for w in windows]
    assert len(partitions) == 3 and all(p.startswith("user_id") for p in partitions)
    assert any("_day" in p for p in partitions)
