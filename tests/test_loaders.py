import pytest
from pyspark.sql import functions as F

from starforge.config import new_workspace
from starforge.sources import  tickets
from starforge.store import Warehouse
from tests.helpers import SONGS

PATHS = ["$['artist']", "$['auth']", "$['firstName']", "$['gender']", "$['itemInSession']", "$['lastName']",
         "$['length']", "$['level']", "$['location']", "$['method']", "$['page']", "$['registration']",
         "$['sessionId']", "$['song']", "$['status']", "$['ts']", "$['userAgent']", "$['userId']"]


def lines_df(spark, lines):
    return spark.createDataFrame([("f.json", i + 1, l) for i, l in enumerate(lines)], "src_file string, line_no int, line string")


def test_ticket_rules(spark):
    # Invented ticket lines: good, empty holder, bad level, wide section, short, wide price.
    lines = ["1;2;3;1;A;B;C;4;10.50", "2.0;2;3;-9;A;B;C;;7.5", "3;2;3;10;A;B;C;4;1.00",
             "4;2;3;1;" + "S" * 16 + ";B;C;4;1.00", "5;2;3;1;A;B;C", "6;2;3;1;A;B;C;4;1000000.00",
             "7;2;3;1;A;;C;4;1.00"]
    parsed = tickets.parse_ticket_lines(lines_df(spark, lines))
    out = {r.line_no: r for r in parsed.collect()}
    assert out[1].reason is None and float(out[1].ticket_price) == 10.5
    assert out[2].reason is None and out[2].ticketholder_id is None and out[2].id == 2.0
    assert all(out[i].reason is not None for i in (3, 4, 5, 6, 7))


def test_failed_overwrite_keeps_previous_table(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-store"))
    wh.write("t", spark.range(3))
    bad = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error("boom")).otherwise(F.col("id")))
    with pytest.raises(Exception):
        wh.write("t", bad)
    assert sorted(r.id for r in wh.read("t").collect()) == [0, 1, 2]
    wh.write("t", spark.range(2), mode="append", run="x")
    assert wh.count("t") == 5 and wh.loaded_by("t") == "x"
    assert Warehouse(spark, wh.root).count("t") == 5


def test_upserts_touch_only_their_partitions_and_leave_one_scan(spark):
    from starforge.operators.merge import BUCKET, upsert_by_key

    wh = Warehouse(spark, new_workspace(spark, "test-replace"))
    base = spark.createDataFrame([(i, f"v{i}") for i in range(20)], "k int, v string")
    upsert_by_key(wh, "t", base, ["k"], buckets=4)
    files = {r[BUCKET]: r.f for r in wh.stored("t").select(BUCKET, F.input_file_name().alias("f")).collect()}
    touched = upsert_by_key(wh, "t", spark.createDataFrame([(3, "new"), (99, "added")], "k int, v string"), ["k"])
    assert {r.k: r.v for r in wh.read("t").collect()} == {**{i: f"v{i}" for i in range(20)}, 3: "new", 99: "added"}
    now = {r[BUCKET]: r.f for r in wh.stored("t").select(BUCKET, F.input_file_name().alias("f")).collect()}
    assert set(touched) < set(files) and all((files[b] == now[b]) == (b not in touched) for b in files)
    for i in range(12):
        upsert_by_key(wh, "t", spark.createDataFrame([(i, "again")], "k int, v string"), ["k"])
    assert wh.read("t")._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1 and wh.count("t") == 21


def test_staging_load_from_files(spark, tmp_path):
    from starforge.plans.loads import load_staging

    # Invented log and song files for the test.
    logs = tmp_path / "log_data" / "2018" / "11"
    logs.mkdir(parents=True)
    (logs / "2018-11-01-events.json").write_text('{"userId": "5", "page": "NextSong", "ts": 1541030400000}\n'
                                                  '{"userId": "", "page": "Home", "ts": 1.5410304E12}\n')
    songs = tmp_path / "song_data" / "A" / "B"
    songs.mkdir(parents=True)
    (songs / "TRAB1.json").write_text('{"song_id": "S1", "title": "T", "artist_id": "A1", "year": 0, '
                                      '"duration": 10.5, "num_songs": 1, "extra": true}\n')
    paths = spark.createDataFrame(list(enumerate(PATHS, start=1)), "position int, path string")
    wh = Warehouse(spark, new_workspace(spark, "test-staging"))
    load_staging(wh, str(tmp_path / "log_data"), paths, str(tmp_path / "song_data"))
    assert sorted(((r.user_id or 0, r.page, r.ts) for r in wh.read("staging_events").collect())) == [
        (0, "Home", 1541030400000), (5, "NextSong", 1541030400000)]
    assert [(r.song_id, r.year, r.duration) for r in wh.read("staging_songs").collect()] == [("S1", 0, 10.5)]


def test_raw_files_to_star_in_one_call(spark, tmp_path):
    """Quoted and empty numbers count as numbers and NULL; a bad record changes no table. (Made-up rows.)"""
    import json

    from starforge.plans.loads import load_staging, run_star_etl_from_files

    logs, songs = tmp_path / "logs" / "2018", tmp_path / "songs" / "A"
    logs.mkdir(parents=True)
    songs.mkdir(parents=True)
    keys = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page",
            "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": [f"$['{k}']" for k in keys]}, indent=1))
    (logs / "a.json").write_text(json.dumps(
        {"page": "NextSong", "song": "Alpha", "length": "200.2", "ts": 1541289600000, "userId": "7", "sessionId": 1, "level": "free"}) + "\n")
    song = {"song_id": "s1", "title": "Alpha", "artist_id": "a1", "artist_name": "North", "duration": "200.4", "year": "2001",
            "num_songs": 1, "artist_latitude": "", "other": 5}
    (songs / "s1.json").write_text(json.dumps(song))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    inputs = f"{tmp_path}/logs/", str(tmp_path / "paths.json"), f"{tmp_path}/songs/"
    plays = run_star_etl_from_files(wh, *inputs).collect()
    assert [(p.user_id, p.song_id, p.artist_id) for p in plays] == [(7, "s1", "a1")]
    assert [(r.year, r.duration) for r in wh.read("songs").collect()] == [(2001, 200)]
    assert wh.read("staging_songs").first().artist_latitude is None

    load_staging(wh, *inputs, mode="append")
    for table, key in (("staging_events", "staging_events_id"), ("staging_songs", "staging_songs_id")):
        assert wh.read(table).select(key).distinct().count() == 2
    (songs / "s2.json").write_text(json.dumps(song | {"year": "soon"}))
    with pytest.raises(Exception, match="bad year"):
        run_star_etl_from_files(wh, *inputs)
    assert wh.count("staging_events") == 2 and wh.count("songplays") == 1
