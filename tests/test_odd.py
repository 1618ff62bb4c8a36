"""The same SQL oracles over the odd tables (NULLs, repeated rows, repeated keys), and
independence from the shuffle partition count and the session time zone."""

import duckdb
import pytest

from starforge.plans import activity, etl, history, loads
from tests.conftest import TABLES, data_dir, rows_of


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_fact_refuses_anonymous_plays(spark, odd):
    folder, con = odd
    assert con.execute("SELECT COUNT(*) FROM log_events WHERE page = 'NextSong' AND user_id IS NULL").fetchall()[0][0]
    with pytest.raises(Exception, match="must not be NULL"):
        etl.build_fact_songplays_job(spark, folder)


def test_results_do_not_depend_on_partitions_or_time_zone(spark, sf001):
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    jobs = [activity.daily_active_users_job, activity.top_songs_per_day_job, etl.build_dim_users_job,
            history.user_level_history_job, etl.build_dim_time_job]
    first = [rows_of(j(spark, sf001)) for j in jobs]
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        second = [rows_of(j(spark, sf001)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
    assert first == second
