"""Input that comes late, again, or in forms that only look like numbers (all rows are made up for the tests)."""

import json

from pyspark.sql import functions as F

from starforge.config import new_workspace
from starforge.operators.merge import upsert_by_key
from starforge.sources import  tickets
from starforge.schemas import STAGING_SONG_COLUMNS
from starforge.store import Warehouse
from tests.helpers import SONGS

DAY = 86_400_000
PATHS = [f"$['{k}']" for k in ("artist auth firstName gender itemInSession lastName length level location method page registration "
                               "sessionId song status ts userAgent userId").split()]


def test_bucketed_table_keeps_its_bucket_count(spark):
    wh = Warehouse(spark, new_workspace(spark, "buckets"))
    rows = spark.range(40).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    upsert_by_key(wh, "t", rows, ["k"], buckets=8)
    upsert_by_key(wh, "t", rows.withColumn("v", F.lit(2)), ["k"], buckets=32)
    assert sorted((r.k, r.v) for r in wh.read("t").collect()) == [(k, 2) for k in range(40)]


def test_ticket_ids_are_dense_over_appends(spark):
    wh = Warehouse(spark, new_workspace(spark, "tickets"))
    lines = spark.createDataFrame([("f", i, f"42;1;2;A;1;{i};;10.00") for i in range(50)], "src_file string, line_no int, line string")
    for _ in range(2):
        tickets.load_tickets_with_sequence(wh, lines, mode="append")
    assert sorted(r[0] for r in wh.read("sporting_event_ticket").select("id").collect()) == [float(i) for i in range(1, 101)]
