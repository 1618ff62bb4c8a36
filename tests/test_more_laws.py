"""Brute-force versions and laws for queries without a SQL oracle."""

import json

from pyspark.sql import functions as F

from starforge.plans import activity, etl, loads, reports, star
from starforge.sources.tables import read_source
from tests.conftest import duck_rows, rows_of


def test_dropped_users_match_brute_force(spark, sf001, duck):
    got = reports.users_dropped_by_latest_event_job(spark, sf001)
    want = duck_rows(duck, """
        WITH l AS (SELECT user_id, page, ts FROM log_events WHERE user_id IS NOT NULL
                   QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ts DESC, src_file, src_line) = 1),
        p AS (SELECT user_id, COUNT(*) AS plays FROM log_events WHERE page = 'NextSong' AND user_id IS NOT NULL
              GROUP BY user_id)
        SELECT CAST(l.user_id AS INTEGER), p.plays, l.ts, l.page FROM l JOIN p USING (user_id)
        WHERE l.page <> 'NextSong'""")
    assert rows_of(got) == want


def test_listening_summary_matches_brute_force(spark, sf001, duck):
    got = activity.user_listening_summary_job(spark, sf001).drop("current_level")
    want = duck_rows(duck, """
        SELECT user_id, COUNT(*) FILTER (WHERE page = 'NextSong'),
               COUNT(DISTINCT song) FILTER (WHERE page = 'NextSong'), COUNT(DISTINCT session_id),
               MIN(ts) FILTER (WHERE page = 'NextSong'), MAX(ts) FILTER (WHERE page = 'NextSong')
        FROM (SELECT DISTINCT ON (src_file, src_line) * FROM log_events) WHERE user_id IS NOT NULL
        GROUP BY user_id HAVING COUNT(*) FILTER (WHERE page = 'NextSong') > 0""")
    assert rows_of(got) == want


def test_ambiguous_and_unmatched_titles_follow_the_written_songs(spark, sf001, duck):
    staged = star.staging_songs_from_records(read_source(spark, sf001, "song_records"))
    songs, artists = star.build_dim_songs(staged), star.build_dim_artists(staged)
    songs_rows = [tuple(r) for r in songs.select("title", "duration", "song_id", "artist_id").collect()]
    duck.execute("CREATE OR REPLACE TEMP TABLE s (title VARCHAR, duration INTEGER, song_id VARCHAR, artist_id VARCHAR)")
    duck.executemany("INSERT INTO s VALUES (?, ?, ?, ?)", songs_rows)
    log = read_source(spark, sf001, "log_events")
    amb = reports.ambiguous_song_matches(songs, log)
    assert rows_of(amb) == duck_rows(duck, """
        WITH k AS (SELECT title, duration, COUNT(*) AS n FROM s GROUP BY 1, 2 HAVING COUNT(*) >= 2),
        p AS (SELECT song, CAST(length AS INTEGER) AS d, COUNT(*) AS plays FROM log_events
              WHERE page = 'NextSong' AND length IS NOT NULL GROUP BY 1, 2)
        SELECT k.title, k.duration, k.n, COALESCE(p.plays, 0), k.n * COALESCE(p.plays, 0)
        FROM k LEFT JOIN p ON p.song = k.title AND p.d = k.duration""")
    unmatched = reports.unmatched_play_titles(log, songs, artists)
    assert rows_of(unmatched) == duck_rows(duck, """
        WITH p AS (SELECT * FROM log_events WHERE page = 'NextSong'),
        u AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.title = p.song
                                                AND s.duration = CAST(p.length AS INTEGER)))
        SELECT song, COUNT(*), COUNT(DISTINCT user_id),
               COALESCE(song IS NOT NULL AND EXISTS (SELECT 1 FROM s WHERE lower(trim(s.title)) = lower(trim(u.song))),
                        FALSE)
        FROM u GROUP BY song""")


def test_partitioned_fact_laws(spark, sf001):
    by_month = {(r.year, r.month): r.rows for r in reports.partition_songplays_by_month_job(spark, sf001).collect()}
    fact = etl.build_fact_songplays_job(spark, sf001)
    want = {(r[0], r[1]): r[2] for r in fact.groupBy(F.year("start_time"), F.month("start_time")).count().collect()}
    assert by_month == want


def test_star_load_counts_follow_the_inputs(spark, sf001, duck):
    counts = {r.table_name: r.rows for r in etl.run_star_etl_job(spark, sf001).collect()}
    assert counts["staging_events"] == duck.execute("SELECT COUNT(*) FROM log_events").fetchall()[0][0]
    assert counts["staging_songs"] == duck.execute("SELECT COUNT(*) FROM song_records").fetchall()[0][0]
    assert counts["artists"] == duck.execute("SELECT COUNT(DISTINCT artist_id) FROM song_records").fetchall()[0][0]
    assert counts["songs"] == duck.execute("SELECT COUNT(DISTINCT song_id) FROM song_records").fetchall()[0][0]
    assert counts["time"] == duck.execute("SELECT COUNT(DISTINCT ts) FROM log_events").fetchall()[0][0]
    assert counts["songplays"] >= duck.execute("SELECT COUNT(*) FROM log_events WHERE page = 'NextSong'").fetchall()[0][0]


def test_raw_star_load_laws(spark, sf001, duck):
    counts = {r.table_name: r.rows for r in loads.run_star_etl_from_raw_job(spark, sf001).collect()}
    assert counts["staging_events"] + counts["log_quarantine"] == duck.execute(
        "SELECT COUNT(*) FROM log_json").fetchall()[0][0]
    assert counts["staging_songs"] + counts["song_quarantine"] == duck.execute(
        "SELECT COUNT(*) FROM song_records").fetchall()[0][0]


def test_bad_log_lines_are_bad_to_a_strict_parser(spark, sf001, duck):
    bad = {(r.src_file, r.line_no): r.reason for r in loads.quarantine_bad_log_lines_job(spark, sf001).collect()}
    for (src, no, line) in duck.execute("SELECT src_file, line_no, line FROM log_json").fetchall():
        try:
            ok = isinstance(json.loads(line), dict)
        except ValueError:
            ok = False
        assert (bad.get((src, no)) == "malformed") == (not ok)
