"""The library's tables: Parquet tables in Spark's catalogue, all of one database.

``write`` replaces a table: the new contents are written to a folder of their own, and only when
they are complete does the table's name pass to them, so a write that fails leaves the earlier contents.
``append`` adds rows. ``replace_partitions`` rewrites only the partitions that its rows fall in, so
that doing it again, after a crash or for a second delivery, changes nothing twice.

Columns whose names begin with an underscore only arrange the files. ``read`` leaves them out,
``stored`` has them. Table names last as long as the session's catalogue: give the session a metastore
to find the tables again from another one.
"""

from __future__ import annotations

import re
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

# Table properties: the run that wrote the table last, and a value that changes with every write.
LOADED_BY, VERSION = "loaded_by", "version"


def next_id(wh: Warehouse, table: str, column: str) -> int:
    """The first whole number above all ids stored in ``table``; 1 for a new table."""
    if not wh.exists(table):
        return 1
    return int(wh.read(table).agg(F.coalesce(F.max(column), F.lit(0))).first()[0]) + 1


class Warehouse:
    """A database whose files lie in ``root``, which should be shared storage (see ``config.shared_root``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.database = re.sub(r"\W+", "_", self.root.rsplit("/", 1)[-1]).lower() + f"_{zlib.crc32(self.root.encode()):08x}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # -- writes -------------------------------------------------------------------
    def _written(self, table: str, df: DataFrame, partition_by: list[str] | None, bucket_by: tuple[int, list[str]] | None) -> str:
        """``df`` as a table with a name and a folder of its own."""
        fresh = f"{table}_{uuid.uuid4().hex}"
        writer = df.write.option("path", f"{self.root}/{table}/{fresh}").option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(*bucket_by).sortBy(*bucket_by[1])
        writer.saveAsTable(self.name(fresh))
        return fresh

    def write_many(self, frames: dict[str, DataFrame], mode: str = "overwrite", run: str | None = None,
                   partition_by: dict[str, list[str]] | None = None, bucket_by: dict[str, tuple[int, list[str]]] | None = None) -> None:
        """Replace several tables, or append to them. No table changes before the rows of all are complete.
        ``run`` is kept with the tables (see ``loaded_by``)."""
        if mode not in ("overwrite", "append"):
            raise ValueError("mode must be 'overwrite' or 'append'")
        appended = {t for t in frames if mode == "append" and self.exists(t)}
        if appended and len(frames) == 1:
            (table, df), = frames.items()
            df.select(*self.stored(table).columns).write.insertInto(self.name(table))
        else:
            fresh = {t: self._written(t, df, (partition_by or {}).get(t), (bucket_by or {}).get(t)) for t, df in frames.items()}
            for table, new in fresh.items():
                if table in appended:
                    self.spark.table(self.name(new)).select(*self.stored(table).columns).write.insertInto(self.name(table))
                    self.drop(new)
                else:
                    self.drop(table)
                    self.spark.sql(f"ALTER TABLE {self.name(new)} RENAME TO {self.name(table)}")
        for table in frames:
            self._changed(table)
            if run:
                self.set_property(table, LOADED_BY, run)

    def write(self, table: str, df: DataFrame, mode: str = "overwrite", run: str | None = None,
              partition_by: list[str] | None = None, bucket_by: tuple[int, list[str]] | None = None) -> None:
        self.write_many({table: df}, mode, run, {table: partition_by}, {table: bucket_by})

    def append(self, table: str, df: DataFrame) -> None:
        self.write(table, df, mode="append")

    def replace_partitions(self, table: str, df: DataFrame, partition_by: list[str]) -> None:
        """Put ``df`` in place of the partitions that it has rows in; the others keep their files. ``df`` may read ``table``."""
        if self.exists(table):
            df.select(*self.stored(table).columns).write.insertInto(self.name(table), overwrite=True)
            self._changed(table)
        else:
            self.write(table, df, partition_by=partition_by)

    def empty_partitions(self, table: str, column: str, values: list) -> None:
        """Remove all rows of some partitions, files included."""
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in self.stored(table).schema if f.name != column)
        for value in values:
            self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION (`{column}` = :value) SELECT {nothing} WHERE false",
                           args={"value": value})

    # -- catalogue ------------------------------------------------------------------
    def create(self, table: str, schema: StructType) -> bool:
        """Create ``table`` empty with ``schema`` unless it exists; True if created."""
        if self.exists(table):
            return False
        self.write(table, self.spark.createDataFrame([], schema))
        return True

    def drop(self, table: str) -> bool:
        """Take ``table`` out of the catalogue if it is there; True if it was. Its files stay."""
        found = self.exists(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        return found

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(f"`{self.database}`") if not t.isTemporary)

    def set_property(self, table: str, key: str, value: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def get_property(self, table: str, key: str) -> str | None:
        if not self.exists(table):
            return None
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}.get(key)

    def _changed(self, table: str) -> None:
        self.set_property(table, VERSION, uuid.uuid4().hex)

    def version(self, table: str) -> str | None:
        """A value that is another one after each write to ``table``."""
        return self.get_property(table, VERSION)

    def loaded_by(self, table: str) -> str | None:
        """The run that wrote ``table`` last, if it gave its name."""
        return self.get_property(table, LOADED_BY)

    def insert(self, table: str, df: DataFrame, columns: list[str] | None = None) -> None:
        """Append ``df`` to ``table``, matching its columns to ``columns`` (default: the
        table's columns in order) by position and casting each to the table's type."""
        target = self.schema(table)
        names = columns or target.names
        if len(names) != len(df.columns):
            raise ValueError(f"{len(df.columns)} values for {len(names)} columns of {table}")
        renamed = df.toDF(*names)
        typed = []
        for f in target.fields:
            value = (renamed[f.name] if f.name in names else F.lit(None)).cast(f.dataType)
            rules = []
            if f.metadata.get("not_null"):
                rules.append((value.isNull(), f"{table}.{f.name} must not be NULL"))
            if "max_bytes" in f.metadata:
                rules.append((F.octet_length(value) > f.metadata["max_bytes"],
                              f"{table}.{f.name} is wider than {f.metadata['max_bytes']} bytes"))
            # Declared rules are checked inside the write's tasks: a breaking row fails it.
            for bad, message in rules:
                value = F.when(bad, F.raise_error(F.lit(message))).otherwise(value)
            typed.append(value.alias(f.name, metadata=f.metadata))
        self.append(table, renamed.select(*typed))

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    def describe(self) -> DataFrame:
        """(table_name, position, column_name, data_type, max_bytes, not_null) of every
        table, the declared width and NOT NULL rule coming from the field metadata."""
        rows = [(t, i + 1, f.name, f.dataType.simpleString(), f.metadata.get("max_bytes"),
                 bool(f.metadata.get("not_null", False)))
                for t in self.tables() for i, f in enumerate(self.schema(t).fields)]
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string, max_bytes int, "
                  "not_null boolean")

    # -- reads --------------------------------------------------------------------
    def stored(self, table: str) -> DataFrame:
        """All columns of ``table``, those that arrange its files included."""
        if not self.exists(table):
            raise KeyError(f"there is no table {table!r} in {self.root}")
        return self.spark.table(self.name(table))

    def read(self, table: str) -> DataFrame:
        df = self.stored(table)
        return df.select(*[c for c in df.columns if not c.startswith("_")])

    def count(self, table: str) -> int:
        return self.read(table).count()
