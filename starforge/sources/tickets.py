"""Ticket files: gzip text, ';'-delimited, no header, no quoting, nine fields per line.

A line is good when it has exactly nine fields; id, sporting_event_id,
sport_location_id and a non-empty ticketholder_id are decimal numbers; seat_level is an
integer from -9 to 9; ticket_price has at most 6 integer digits and 2 decimals;
seat_section fits 15 bytes and seat_row and seat 10; and only ticketholder_id is empty
(giving NULL). Everything is checked with built-in expressions on the split fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge import schemas
from starforge.operators import fail_when
from starforge.operators.keys import with_dense_ids
from starforge.store import Warehouse, next_id

TICKET_NAMES = [n for n, _ in schemas.TICKET_COLUMNS]
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_LEVEL = r"^[+-]?[0-9]+$"
_PRICE = r"^[+-]?([0-9]{1,6}(\.[0-9]{0,2})?|\.[0-9]{1,2})$"


def read_ticket_files(spark: SparkSession, prefix: str) -> DataFrame:
    """(src_file, line) of every file whose name starts with ``prefix``. Gzip files are not
    splittable, so each is read by one task; many files sharing a prefix load in parallel."""
    return (spark.read.option("recursiveFileLookup", "true").text(f"{prefix}*")
            .select(F.col("_metadata.file_path").alias("src_file"), F.col("value").alias("line")))


def _checked_fields(fields: Column, names: list[str]) -> tuple[list[Column], Column]:
    """Converted columns for the given field names (positions in ``fields``) and a reason."""
    f = {n: F.get(fields, i) for i, n in enumerate(names)}
    problems = []
    values = {}
    for n in ("id", "sporting_event_id", "sport_location_id"):
        if n in f:
            problems.append(F.when(~f[n].rlike(_DECIMAL), F.lit(f"{n} is not a number")))
            values[n] = f[n].try_cast("double")
    holder = f["ticketholder_id"]
    problems.append(F.when((holder != "") & ~holder.rlike(_DECIMAL), F.lit("ticketholder_id is not a number")))
    values["ticketholder_id"] = F.when(holder != "", holder.try_cast("double"))
    level = f["seat_level"]
    level_int = level.try_cast("int")
    problems.append(F.when(~level.rlike(_LEVEL) | level_int.isNull() | (level_int < -9) | (level_int > 9),
                           F.lit("seat_level out of range")))
    values["seat_level"] = level_int.try_cast("decimal(1,0)")
    price = f["ticket_price"]
    problems.append(F.when(~price.rlike(_PRICE), F.lit("ticket_price out of range")))
    values["ticket_price"] = price.try_cast("decimal(8,2)")
    for n, w in schemas.TICKET_WIDTHS.items():
        problems.append(F.when(F.octet_length(f[n]) > w, F.lit(f"{n} wider than {w} bytes")))
        values[n] = f[n]
    for n in names:
        if n != "ticketholder_id":
            problems.append(F.when(f[n] == "", F.lit(f"{n} is empty")))
    reason = F.coalesce(*problems)
    typed = [values[n].cast(t).alias(n) for n, t in schemas.TICKET_COLUMNS if n in names]
    return typed, reason


def parse_ticket_lines(lines: DataFrame, with_id: bool = True, line_col: str = "line", sep: str = ";") -> DataFrame:
    """Input columns plus the typed ticket columns and ``reason`` (NULL for a good line).
    Fields are split on the literal ``sep``, without quoting or trimming."""
    names = TICKET_NAMES if with_id else TICKET_NAMES[1:]
    fields = F.split(F.col(line_col), "\\Q" + sep + "\\E", -1)
    typed, reason = _checked_fields(F.col("_f"), names)
    n = len(names)
    full_reason = F.when(F.size("_f") != n, F.lit(f"expected {n} fields")).otherwise(reason)
    return lines.withColumn("_f", fields).select(*lines.columns, *typed, full_reason.alias("reason"))


def load_tickets(wh: Warehouse, lines: DataFrame, table: str = "sporting_event_ticket", mode: str = "overwrite") -> None:
    """Strict load: any bad line fails the write and the table keeps its previous contents."""
    parsed = parse_ticket_lines(lines)
    checked = fail_when(parsed, "id", F.col("reason").isNotNull(), "bad ticket line",
                        F.concat_ws(" ", F.col("reason"), F.lit("in"), F.col("line")))
    wh.write(table, checked.select(*TICKET_NAMES), mode=mode)


def split_ticket_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = parse_ticket_lines(lines)
    good = parsed.where(F.col("reason").isNull()).select("src_file", "line_no", *TICKET_NAMES)
    bad = parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason", "line")
    return good, bad


def load_tickets_quarantine(wh: Warehouse, lines: DataFrame, table: str = "sporting_event_ticket",
                            quarantine: str = "ticket_quarantine", mode: str = "overwrite") -> None:
    good, bad = split_ticket_lines(lines)
    wh.write_many({table: good, quarantine: bad}, mode=mode)


def load_tickets_with_sequence(wh: Warehouse, lines: DataFrame, table: str = "sporting_event_ticket",
                               mode: str = "overwrite") -> None:
    """Strict load of lines that omit the id field: ids come from a sequence (distinct
    positive whole numbers, stored as DOUBLE as the column declares), above any id
    already in the table when appending."""
    start = next_id(wh, table, "id") if mode == "append" else 1
    parsed = fail_when(parse_ticket_lines(lines, with_id=False), "sporting_event_id", F.col("reason").isNotNull(),
                       "bad ticket line", F.concat_ws(" ", F.col("reason"), F.lit("in"), F.col("line")))
    # Without gaps, so that ids stay small enough for a double to tell them apart.
    with_ids = with_dense_ids(parsed.select(*TICKET_NAMES[1:]), "_seq", start=start)
    rows = with_ids.select(F.col("_seq").cast("double").alias("id"), *TICKET_NAMES[1:])
    wh.write(table, rows, mode=mode)


# The good ticket lines, stated in DuckDB SQL over ticket_lines (f[1..9] are the fields).
GOOD_TICKET_LINES_SQL = r"""
WITH p AS (SELECT src_file, line_no, line, string_split(line, ';') AS f FROM ticket_lines)
SELECT * FROM p
WHERE len(f) = 9
  AND regexp_full_match(f[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND (f[8] = '' OR regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) BETWEEN -9 AND 9
  AND regexp_full_match(f[9], '[+-]?([0-9]{1,6}(\.[0-9]{0,2})?|\.[0-9]{1,2})')
  AND f[5] <> '' AND f[6] <> '' AND f[7] <> ''
  AND octet_length(encode(f[5])) <= 15 AND octet_length(encode(f[6])) <= 10 AND octet_length(encode(f[7])) <= 10
"""

LOAD_TICKETS_QUARANTINE_SQL = f"""
SELECT src_file, line_no, CAST(f[1] AS DOUBLE) AS id, CAST(f[2] AS DOUBLE) AS sporting_event_id,
       CAST(f[3] AS DOUBLE) AS sport_location_id, CAST(CAST(f[4] AS INTEGER) AS DECIMAL(1,0)) AS seat_level,
       f[5] AS seat_section, f[6] AS seat_row, f[7] AS seat,
       CASE WHEN f[8] = '' THEN NULL ELSE CAST(f[8] AS DOUBLE) END AS ticketholder_id,
       CAST(f[9] AS DECIMAL(8,2)) AS ticket_price
FROM ({GOOD_TICKET_LINES_SQL})
"""

TICKET_SALES_BY_EVENT_SQL = f"""
SELECT CAST(f[2] AS DOUBLE) AS sporting_event_id, CAST(CAST(f[4] AS INTEGER) AS DECIMAL(1,0)) AS seat_level,
       COUNT(*) AS tickets, CAST(SUM(CAST(f[9] AS DECIMAL(8,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(ROUND(SUM(CAST(f[9] AS DECIMAL(8,2))) / COUNT(*), 2) AS DECIMAL(10,2)) AS avg_price,
       COUNT(*) FILTER (WHERE f[8] = '') AS no_holder
FROM ({GOOD_TICKET_LINES_SQL}) GROUP BY 1, 2
"""


def ticket_sales_by_event(tickets: DataFrame) -> DataFrame:
    """Per (sporting_event_id, seat_level): tickets, exact revenue, average price, no holder.

    A hot event is pre-aggregated in every task before the shuffle."""
    out = tickets.groupBy("sporting_event_id", "seat_level").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("ticket_price").cast("decimal(18,2)").alias("revenue"),
        F.count(F.when(F.col("ticketholder_id").isNull(), 1)).alias("no_holder"))
    return out.select("sporting_event_id", "seat_level", "tickets", "revenue",
                      F.round(F.col("revenue") / F.col("tickets"), 2).cast("decimal(10,2)").alias("avg_price"),
                      "no_holder")
