"""Working tables of the operators, kept in the shared folder so that a lost executor costs no rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starforge.config import new_workspace


# Rows go to Python in batches of at most so many bytes: ten thousand long texts at once would not fit there.
BATCH_BYTES = 16 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back: this cuts
    the lineage, fixes generated ids and lets the next join plan with real sizes.
    Parquet is read thousands of rows at once, so rows of several MB need a limit of ``rows_per_file``."""
    path = f"{new_workspace(df.sparkSession, 'llm')}/{name}"
    conf = df.sparkSession.conf
    before = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    finally:
        conf.set(BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
