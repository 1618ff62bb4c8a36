"""Small hand-made inputs for the tests (invented rows, not real listening data)."""

from starforge import schemas

EVENT_COLUMNS = [n for n, _ in schemas.STAGING_EVENT_COLUMNS]
SONG_COLUMNS = [n for n, _ in schemas.STAGING_SONG_COLUMNS]

LOG_SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.STAGING_EVENT_COLUMNS) + \
    ", src_file string, src_line int"
SONG_SCHEMA = ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.STAGING_SONG_COLUMNS) + ", src_file string"


def log_rows(spark, rows: list[dict]):
    full = []
    for i, r in enumerate(rows):
        base = {n: None for n in EVENT_COLUMNS}
        base.update({"auth": "Logged In", "method": "PUT", "status": 200, "item_in_session": 0,
                     "src_file": "log_data/2018/11/2018-11-04-events-00.json", "src_line": i + 1})
        base.update(r)
        full.append(tuple(base[n] for n in EVENT_COLUMNS + ["src_file", "src_line"]))
    return spark.createDataFrame(full, LOG_SCHEMA)


def song_rows(spark, rows: list[dict]):
    full = []
    for i, r in enumerate(rows):
        base = {n: None for n in SONG_COLUMNS}
        base.update({"num_songs": 1, "src_file": f"song_data/A/B/C/TR{i:04d}.json"})
        base.update(r)
        full.append(tuple(base[n] for n in SONG_COLUMNS + ["src_file"]))
    return spark.createDataFrame(full, SONG_SCHEMA)


# Catalogue cases: earliest year wins, year 0 is lowest, NULL year last, ties, halves.
SONGS = [
    dict(song_id="s1", title="Alpha", artist_id="a1", artist_name="North", year=2001, duration=200.2),
    dict(song_id="s1", title="Alpha remaster", artist_id="a1", artist_name="North II", year=2010, duration=200.2),
    dict(song_id="s2", title="Beta", artist_id="a1", artist_name="North Trio", year=0, duration=180.7),
    dict(song_id="s3", title="Alpha", artist_id="a2", artist_name="South", year=1999, duration=200.4),
    dict(song_id="s4", title="Gamma draft", artist_id="a3", artist_name="East draft", year=None, duration=90.0),
    dict(song_id="s4", title="Gamma", artist_id="a3", artist_name="East", year=2005, duration=90.0),
    dict(song_id="s5", title="Delta", artist_id="a3", artist_name="East tie", year=2005, duration=120.5),
]

# Event cases: fan-out, rounding-dependent matches, latest-event users, shared timestamps.
EVENTS = [
    dict(user_id=1, level="free", page="NextSong", song="Alpha", length=200.1, ts=1541289600000, session_id=1),
    dict(user_id=1, level="paid", page="NextSong", song="Beta", length=181.2, ts=1541289600123, session_id=1),
    dict(user_id=2, level="free", page="NextSong", song="Gamma", length=90.0, ts=1541289600123, session_id=2),
    dict(user_id=2, level="free", page="Logout", ts=1541376000000, session_id=2),
    dict(user_id=None, level="free", page="Home", ts=1546214400000, session_id=5, auth="Logged Out"),
    dict(user_id=3, level="paid", page="NextSong", song="alpha", length=200.1, ts=1541894399999, session_id=3),
    dict(user_id=3, level="free", page="NextSong", song="Delta", length=121.0, ts=1541894399999, session_id=3),
]
