import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["log_events", "log_json", "log_paths", "song_records", "ticket_lines"]


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (SparkSession.builder.master("local[*]").appName("starforge-tests")
               .config("spark.sql.shuffle.partitions", "8").config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", scratch).getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "normalize") and hasattr(value, "as_tuple"):
        return float(value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
