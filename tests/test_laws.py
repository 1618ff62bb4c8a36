"""Laws and error bounds of queries whose output is not fixed row for row."""

import math

from pyspark.sql import functions as F

from starforge.plans import loads, reports
from starforge.plans.activity import sample_play_events
from starforge.sources.tables import read_source

PLAYS = "FROM log_events WHERE page = 'NextSong' AND song IS NOT NULL"


def test_sample_is_a_bernoulli_subset(spark, sf001, duck):
    log = read_source(spark, sf001, "log_events")
    sample = sample_play_events(log)
    n = duck.execute("SELECT COUNT(*) FROM log_events WHERE page = 'NextSong'").fetchall()[0][0]
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert sample.exceptAll(log.where(F.col("page") == "NextSong")).isEmpty()
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, sample_play_events(log).collect()))


def test_dense_songplay_ids_are_repeatable(spark, sf001):
    a = reports.assign_songplay_ids_job(spark, sf001)
    b = reports.assign_songplay_ids_job(spark, sf001)
    rows = sorted(map(tuple, a.collect()))
    assert rows == sorted(map(tuple, b.collect()))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r[1], r[2], "" if r[3] is None else "\x00" + r[3]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1], k[2].encode()))


def test_log_quarantine_partitions_all_lines(spark, sf001, duck):
    wh = loads.quarantine_load(spark, sf001, "test-quarantine")
    total = duck.execute("SELECT COUNT(*) FROM log_json").fetchall()[0][0]
    assert wh.count("staging_events") + wh.count("log_quarantine") == total
    reasons = {r.reason for r in wh.read("log_quarantine").collect()}
    assert reasons <= {"malformed", "bad_value", "too_long"}


def test_reconcile_flags_files(spark, sf001):
    rows = loads.reconcile_load_counts_job(spark, sf001).collect()
    assert all(r.ok == (r.rejected_rows == 0 and r.source_lines == r.loaded_rows) for r in rows)
    assert all(r.source_lines == r.loaded_rows + r.rejected_rows for r in rows)


def test_match_counts_follow_their_definition(spark, sf001):
    from starforge.functions.numbers import ROUNDINGS
    from starforge.plans import star

    log, records = read_source(spark, sf001, "log_events"), read_source(spark, sf001, "song_records")
    got = {r.rounding: (r.plays, r.matched_rows, r.matched_plays)
           for r in reports.match_counts_by_rounding(log, records).collect()}
    staged = star.staging_songs_from_records(records)
    plays = star.staging_events_from_log(log).where(star.is_play()).withColumn("_id", F.monotonically_increasing_id())
    plays = plays.checkpoint(eager=True)
    for r in ROUNDINGS:
        cat = star.song_catalogue(star.build_dim_songs(staged, r), star.build_dim_artists(staged))
        m = star.match_plays(plays, cat, r)
        want = (plays.count(), m.where(F.col("song_id").isNotNull()).count(),
                m.where(F.col("song_id").isNotNull()).select("_id").distinct().count())
        assert got[r] == want


def test_every_rounding_rule_is_counted_without_plays(spark, sf001):
    log, songs = read_source(spark, sf001, "log_events"), read_source(spark, sf001, "song_records")
    got = reports.match_counts_by_rounding(log.where("page = 'Home'"), songs)
    assert sorted(tuple(r) for r in got.collect()) == [("half_even", 0, 0, 0), ("half_up", 0, 0, 0), ("truncate", 0, 0, 0)]
