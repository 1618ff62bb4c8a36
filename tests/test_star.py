import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.config import new_workspace
from starforge.plans import star
from starforge.plans.etl import run_star_etl
from starforge.store import Warehouse
from tests.helpers import EVENTS, SONGS, log_rows, song_rows


@pytest.fixture
def staged(spark):
    songs = star.staging_songs_from_records(song_rows(spark, SONGS)).withColumn(
        "staging_songs_id", F.monotonically_increasing_id())
    events = star.staging_events_from_log(log_rows(spark, EVENTS)).withColumn(
        "staging_events_id", F.col("src_line").cast("long"))
    return events, songs


def test_artists_take_earliest_year_record(staged):
    _, songs = staged
    got = {r.artist_id: r.name for r in star.build_dim_artists(songs).collect()}
    assert got == {"a1": "North Trio", "a2": "South", "a3": "East"}


def test_songs_round_half_to_even(staged):
    _, songs = staged
    got = {(r.song_id, r.title, r.year, r.duration) for r in star.build_dim_songs(songs).collect()}
    assert got == {("s1", "Alpha", 2001, 200), ("s2", "Beta", 0, 181), ("s3", "Alpha", 1999, 200),
                   ("s4", "Gamma", 2005, 90), ("s5", "Delta", 2005, 120)}


def test_users_need_a_play_as_latest_event(staged):
    events, _ = staged
    assert {(r.user_id, r.level) for r in star.build_dim_users(events).collect()} == {(1, "paid"), (3, "paid")}
    plays_only = {r.user_id for r in star.build_dim_users(events, rank_over="plays").collect()}
    assert plays_only == {1, 2, 3}


@pytest.mark.parametrize("rounding, expected", [
    ("half_even", {(1, "s1"), (1, "s3"), (2, "s2"), (3, "s4"), (6, None), (7, None)}),
    ("truncate", {(1, "s1"), (1, "s3"), (2, None), (3, "s4"), (6, None), (7, None)}),
    ("half_up", {(1, "s1"), (1, "s3"), (2, "s2"), (3, "s4"), (6, None), (7, "s5")}),
])
def test_fact_matches_title_and_whole_seconds(staged, rounding, expected):
    events, songs = staged
    fact = star.build_fact_songplays(events, star.build_dim_songs(songs, rounding), star.build_dim_artists(songs),
                                     rounding, keep=("staging_events_id",))
    assert {(r.staging_events_id, r.song_id) for r in fact.collect()} == expected
    ids = [r.songplay_id for r in fact.collect()]
    assert len(set(ids)) == len(ids) and None not in ids


def test_time_rows_are_zone_free(spark, staged):
    events, _ = staged
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = sorted(tuple(r) for r in star.build_dim_time(events).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        (dt.datetime(2018, 11, 4, 0, 0, 0), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 11, 4, 0, 0, 0, 123000), 0, 4, 44, 11, 2018, 0),
        (dt.datetime(2018, 11, 5, 0, 0, 0), 0, 5, 45, 11, 2018, 1),
        (dt.datetime(2018, 11, 10, 23, 59, 59, 999000), 23, 10, 45, 11, 2018, 6),
        (dt.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
    ]


def test_fact_write_fails_on_anonymous_play(spark, staged):
    events, songs = staged
    anon = events.withColumn("user_id", F.lit(None).cast("int"))
    fact = star.build_fact_songplays(anon, star.build_dim_songs(songs), star.build_dim_artists(songs))
    with pytest.raises(Exception, match="must not be NULL"):
        fact.collect()


def test_two_append_runs_multiply_rows(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-append"))
    log, records = log_rows(spark, EVENTS), song_rows(spark, SONGS)
    run_star_etl(wh, log, records, mode="append")
    counts = {r.table_name: r.rows for r in run_star_etl(wh, log, records, mode="append").collect()}
    assert counts["artists"] == 6 and counts["songs"] == 10 and counts["users"] == 4 and counts["time"] == 10
    assert counts["songplays"] == 6 + 8 * 4 + 2 * 2


def test_large_catalogue_path_gives_the_same_fact(spark, sf001):
    from starforge.sources.tables import read_source

    events = star.staging_events_from_log(read_source(spark, sf001, "log_events"))
    songs_src = star.staging_songs_from_records(read_source(spark, sf001, "song_records"))
    songs, artists = star.build_dim_songs(songs_src), star.build_dim_artists(songs_src)
    cols = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]
    broadcast = star.build_fact_songplays(events, songs, artists).select(*cols)
    shuffled = star.build_fact_songplays(events, songs, artists, max_broadcast_bytes=0).select(*cols)
    assert sorted(map(repr, broadcast.collect())) == sorted(map(repr, shuffled.collect()))
