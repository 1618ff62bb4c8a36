"""The star tables and reports checked by brute force in DuckDB over the written files."""

from urllib.parse import unquote

import duckdb
import pytest

from starforge.plans import reports
from starforge.plans.etl import star_warehouse
from tests.conftest import TABLES, duck_rows, rows_of

STAR = ("artists", "users", "songs", "time", "songplays")


@pytest.fixture(scope="module")
def built(spark, sf001):
    wh = star_warehouse(spark, sf001, "test-brute")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    for t in STAR:
        files = ", ".join(f"'{unquote(f.removeprefix('file://'))}'" for f in wh.stored(t).inputFiles())
        con.execute(f"CREATE VIEW w_{t} AS SELECT * FROM read_parquet([{files}])")
    return wh, con


def scalar(con, sql):
    return con.execute(sql).fetchall()[0][0]


def test_artists_come_from_an_earliest_year_record(built):
    _, con = built
    assert scalar(con, "SELECT COUNT(*) FROM w_artists") == scalar(
        con, "SELECT COUNT(DISTINCT artist_id) FROM song_records")
    assert scalar(con, """
        WITH r AS (SELECT *, RANK() OVER (PARTITION BY artist_id ORDER BY year ASC NULLS LAST) AS rk FROM song_records)
        SELECT COUNT(*) FROM w_artists a WHERE NOT EXISTS (
          SELECT 1 FROM r WHERE r.rk = 1 AND r.artist_id = a.artist_id AND r.artist_name IS NOT DISTINCT FROM a.name
            AND r.artist_location IS NOT DISTINCT FROM a.location
            AND r.artist_latitude IS NOT DISTINCT FROM a.latitude
            AND r.artist_longitude IS NOT DISTINCT FROM a.longitude)""") == 0


def test_songs_come_from_an_earliest_year_record(built):
    _, con = built
    assert scalar(con, "SELECT COUNT(*) FROM w_songs") == scalar(con, "SELECT COUNT(DISTINCT song_id) FROM song_records")
    assert scalar(con, """
        WITH r AS (SELECT *, RANK() OVER (PARTITION BY song_id ORDER BY year ASC NULLS LAST) AS rk FROM song_records)
        SELECT COUNT(*) FROM w_songs s WHERE NOT EXISTS (
          SELECT 1 FROM r WHERE r.rk = 1 AND r.song_id = s.song_id AND r.title = s.title AND r.artist_id = s.artist_id
            AND r.year IS NOT DISTINCT FROM s.year AND CAST(r.duration AS INTEGER) = s.duration)""") == 0


def test_users_follow_the_latest_event_rule(built):
    _, con = built
    latest = """WITH l AS (SELECT user_id, page, first_name, last_name, gender, level FROM log_events
                WHERE user_id IS NOT NULL QUALIFY ts = MAX(ts) OVER (PARTITION BY user_id))"""
    assert scalar(con, latest + """
        SELECT COUNT(*) FROM w_users u WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.user_id = u.user_id
          AND l.page = 'NextSong' AND l.first_name IS NOT DISTINCT FROM u.first_name
          AND l.last_name IS NOT DISTINCT FROM u.last_name AND l.gender IS NOT DISTINCT FROM u.gender
          AND l.level IS NOT DISTINCT FROM u.level)""") == 0
    assert scalar(con, latest + """
        SELECT COUNT(DISTINCT user_id) FROM l WHERE user_id NOT IN (SELECT user_id FROM w_users)
          AND user_id NOT IN (SELECT user_id FROM l WHERE page <> 'NextSong')""") == 0


def test_fact_matches_the_written_catalogue(built):
    wh, con = built
    cols = "start_time, user_id, level, song_id, artist_id, session_id, location, user_agent"
    want = duck_rows(con, f"""
        WITH c AS (SELECT s.title, s.duration, s.song_id, s.artist_id FROM w_songs s
                   JOIN (SELECT DISTINCT artist_id FROM w_artists) a USING (artist_id)),
        p AS (SELECT * FROM log_events WHERE page = 'NextSong')
        SELECT make_timestamp(p.ts * 1000) AS start_time, CAST(p.user_id AS INTEGER) AS user_id, p.level,
               c.song_id, c.artist_id, CAST(p.session_id AS INTEGER) AS session_id, p.location, p.user_agent
        FROM p LEFT JOIN c ON c.title = p.song AND c.duration = CAST(p.length AS INTEGER)""")
    assert rows_of(wh.read("songplays").selectExpr(*cols.split(", "))) == want


def test_reports_match_brute_force_over_written_tables(built):
    wh, con = built
    top = reports.top_songs_by_plays(wh.read("songplays"), wh.read("songs"), wh.read("artists"))
    assert rows_of(top) == duck_rows(con, """
        WITH p AS (SELECT song_id, COUNT(*) AS plays, COUNT(DISTINCT user_id) AS listeners FROM w_songplays
                   WHERE song_id IS NOT NULL GROUP BY song_id)
        SELECT p.song_id, s.title, a.name, p.plays, p.listeners, CAST(RANK() OVER (ORDER BY p.plays DESC) AS INT)
        FROM p LEFT JOIN w_songs s USING (song_id) LEFT JOIN w_artists a ON a.artist_id = s.artist_id""")
    lookup = reports.star_lookup(wh.read("songplays"), wh.read("users"), wh.read("songs"), wh.read("artists"))
    assert rows_of(lookup) == duck_rows(con, """
        SELECT f.songplay_id, f.start_time, f.user_id, u.first_name, u.last_name, f.level, s.title, a.name,
               CAST(t.hour AS INT), CAST(t.weekday AS INT)
        FROM w_songplays f LEFT JOIN w_users u USING (user_id) LEFT JOIN w_songs s USING (song_id)
        LEFT JOIN w_artists a ON a.artist_id = f.artist_id LEFT JOIN w_time t USING (start_time)""")
    fks = reports.audit_foreign_keys({t: wh.read(t) for t in ("songplays", "users", "songs", "artists")})
    assert rows_of(fks) == duck_rows(con, """
        SELECT 'songplays.user_id', CAST(user_id AS VARCHAR), COUNT(*) FROM w_songplays
          WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM w_users) GROUP BY user_id
        UNION ALL SELECT 'songplays.song_id', song_id, COUNT(*) FROM w_songplays
          WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM w_songs) GROUP BY song_id
        UNION ALL SELECT 'songplays.artist_id', artist_id, COUNT(*) FROM w_songplays
          WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM w_artists) GROUP BY artist_id
        UNION ALL SELECT 'songs.artist_id', artist_id, COUNT(*) FROM w_songs
          WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM w_artists) GROUP BY artist_id""")


def test_key_audit_matches_brute_force(spark, sf001, built):
    from starforge.sources.tables import read_source

    wh, con = built
    tables = {t: wh.read(t) for t in STAR}
    got = reports.audit_primary_keys(tables, read_source(spark, sf001, "song_records"),
                                     read_source(spark, sf001, "log_events"))
    checks = [("song_records", "song_id", "song_id"), ("artists", "artist_id", "artist_id"),
              ("users", "CAST(user_id AS VARCHAR)", "user_id"), ("songs", "song_id", "song_id"),
              ("time", "strftime(start_time, '%Y-%m-%d %H:%M:%S.%g')", "start_time"),
              ("songplays", "CAST(songplay_id AS VARCHAR)", "songplay_id")]
    parts = [f"SELECT '{t}', {text}, COUNT(*) FROM {'w_' + t if t != 'song_records' else t} GROUP BY {key} "
             f"HAVING COUNT(*) > 1 OR {key} IS NULL" for t, text, key in checks]
    parts.append("SELECT 'log_events', src_file || ':' || CAST(src_line AS VARCHAR), COUNT(*) FROM log_events "
                 "GROUP BY src_file, src_line HAVING COUNT(*) > 1 OR src_file IS NULL OR src_line IS NULL")
    assert rows_of(got) == duck_rows(con, " UNION ALL ".join(parts))
