"""A loaded star kept up to date: new deliveries, late files, erased users, and the profile of its columns (made-up rows)."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from starforge.config import new_workspace
from starforge.plans import activity, etl, reports, star
from starforge.plans.etl import run_star_etl
from starforge.store import Warehouse
from tests.conftest import rows_of
from tests.helpers import EVENTS, SONGS, log_rows, song_rows

NO_ID = {"songplays": ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]}
FILES = [f"log_data/2018-11-0{d}-events-00.json" for d in (1, 2, 3)]


def contents(wh, table):
    df = wh.read(table)
    return rows_of(df.select(*NO_ID.get(table, sorted(df.columns))))


def events_by_file(spark):
    rows = [dict(r, src_file=FILES[i % 2]) for i, r in enumerate(EVENTS)]
    return log_rows(spark, rows + [dict(user_id=4, page="Home", level="free", ts=1541894300000, session_id=9, src_file=FILES[2])])


def loaded(spark, name, events=None):
    wh = Warehouse(spark, new_workspace(spark, name))
    run_star_etl(wh, events if events is not None else events_by_file(spark), song_rows(spark, SONGS))
    return wh


@pytest.fixture(scope="module")
def delivery(spark):
    """User 2 returns with a play, user 1's latest event is none any more; one song gets an earlier year, one is new."""
    events = [dict(userId="2", page="NextSong", song="New", length=100.0, ts=1546300000000, sessionId=20, level="paid"),
              dict(userId="1", page="Home", ts=1546300000001, sessionId=21, level="free"),
              dict(userId="5", page="NextSong", song="Delta", length=121.0, ts=1541289600000, sessionId=22, level="free")]
    lines = spark.createDataFrame([("new/2019-01-01.json", i + 1, json.dumps(e)) for i, e in enumerate(events)],
                                  "src_file string, line_no int, line string")
    songs = song_rows(spark, [dict(song_id="s5", title="Delta", artist_id="a9", artist_name="West", year=1990, duration=121.2, src_file="new/1"),
                              dict(song_id="s9", title="New", artist_id="a1", artist_name="North late", year=2018, duration=100.0, src_file="new/2")])
    return lines, songs


def test_sessions_that_only_touch_do_not_run_at_once(spark):
    day = 86_400_000
    spans = {1: [(0, 10), (10, 20), (5, 5)], 2: [(0, 10), (9, 20), (9, 12), (30, 40)], 3: [(day - 5, day + 5), (day - 2, 3 * day), (day + 5, day + 6)]}
    rows = [dict(user_id=u, session_id=10 * u + i, ts=t, page="Home", level="free") for u, own in spans.items() for i, span in enumerate(own) for t in span]
    got = activity.concurrent_sessions_by_user(log_rows(spark, rows + rows[:3]))
    assert rows_of(got) == [(2, 4, 3, 3, 3), (3, 3, 3, 2, 8)]


def test_plays_without_a_song_go_around_large_joins(spark, monkeypatch):
    wh = loaded(spark, "lookup")
    tables = [wh.read(t) for t in ("songplays", "users", "songs", "artists")]
    small = rows_of(reports.star_lookup(*tables))
    monkeypatch.setattr(reports, "broadcast_if_small", lambda df: (df, False))
    large = reports.star_lookup(*tables)
    plan = large._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "isnull(song_id" in plan and rows_of(large) == small


def test_a_large_catalogue_is_joined_where_it_lies(spark):
    from starforge.plans import etl

    wh = loaded(spark, "buckets")
    events, want = wh.read("staging_events"), contents(wh, "songplays")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):
            fact = etl.songplays_by_file(wh, events, max_broadcast_bytes=0)
            plan = fact._jdf.queryExecution().executedPlan().toString()
            side = plan[plan.index("song_catalogue") - 400:]
            assert "Bucketed: true" in side and "Exchange" not in side
            assert rows_of(fact.select(*NO_ID["songplays"])) == want
        version = wh.version(etl.CATALOGUE)
        wh.append("songs", wh.read("songs").where("song_id = 's3'").withColumn("song_id", F.lit("s7")))
        assert etl.songplays_by_file(wh, events, max_broadcast_bytes=0).count() > len(want) and wh.version(etl.CATALOGUE) != version
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_log_file_is_stored_in_one_file_after_a_shuffled_join(spark, tmp_path):
    plays = [dict(user_id=1, page="NextSong", song=f"Song {i}", length=100.0, ts=i, session_id=1,
                  src_file=f"log_data/day-{i % 3}.json", src_line=i) for i in range(300)]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    songs = song_rows(spark, [dict(song_id=f"s{i}", title=f"Song {i}", artist_id="a", artist_name="A", year=1, duration=100.0) for i in range(300)])
    etl.run_star_etl(wh, log_rows(spark, plays), songs)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with partitions too large to be merged
    try:
        fact = etl.songplays_by_file(wh, wh.read("staging_events"), max_broadcast_bytes=0)
        wh.write("again", fact, partition_by=["_src_file"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert wh.read("again").where("song_id IS NOT NULL").count() == 300
    assert len(wh.read("again").inputFiles()) == 3


def test_copies_of_log_rows_are_counted_after_the_shuffle(spark):
    rows = [dict(user_id=1, page="Home", level="free", ts=1, session_id=1, src_line=i % 3) for i in range(4)]
    found = activity.dedupe_log_events(log_rows(spark, rows))
    assert sorted((r.src_line, r.copies) for r in found.collect()) == [(0, 2), (1, 1), (2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
