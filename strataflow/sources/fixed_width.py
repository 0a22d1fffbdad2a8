"""Fixed-width text releases: raw records to a typed table, bad records set aside.

The record layout (field name, 1-based start, width, type) is a small metadata
table; it is read once to build the column expressions. Every record is then
parsed by one projection of ``substring`` / ``trim`` / ``cast`` expressions, so
the work is a narrow map over the text, split across tasks like any scan.

The projection is written as SQL expression text and handed to Spark in one
call: a layout of a few hundred fields would otherwise cost thousands of
client round trips to build. Number checks are regular expressions only, so a
blank or malformed field never takes a failing cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A numeric field is a decimal number: optional sign, digits with an optional fraction.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An int field may carry a decimal point only with a zero fraction.
INTEGRAL = r"^[+-]?([0-9]+(\.0*)?|\.0+)$"

TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

STATUS = "status"
PARSED, QUARANTINE = "parsed", "quarantine"


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    width: int
    kind: str


@dataclass(frozen=True)
class Parsed:
    """``rows``: one typed row per good record; ``bad``: file_name, line_no, reason."""

    rows: DataFrame
    bad: DataFrame


def read_layout(layout: DataFrame) -> list[Field]:
    """The record layout as a list of fields, in start order (a small metadata table)."""
    rows = layout.select("field_name", "start_pos", "width", "field_type").orderBy("start_pos").collect()
    fields = [Field(r.field_name, int(r.start_pos), int(r.width), r.field_type) for r in rows]
    unknown = {f.kind for f in fields} - set(TYPES)
    if unknown:
        raise ValueError(f"unknown field types in layout: {sorted(unknown)}")
    return fields


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _slice(f: Field) -> str:
    return f"trim(substring(__r, {int(f.start)}, {int(f.width)}))"


def spread(records: DataFrame) -> DataFrame:
    """Spread records over at least as many tasks as the session has cores.

    A release often comes as a few large text files, which scan as a few tasks;
    parsing is CPU work, so a round-robin repartition lets every core parse. A
    scan that already has enough splits is left alone (no extra exchange).
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    return records.repartition(cores) if records.rdd.getNumPartitions() < cores else records


def check_records(records: DataFrame, fields: list[Field], *, skip: tuple[str, ...] = ("FILLER",),
                  record_col: str = "record", keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Every non-blank record with its keys, ``reason`` (NULL when good) and typed fields.

    One trailing carriage return is removed; blank records are skipped. A record
    shorter than the layout's end, or with a non-blank numeric field that is not a
    decimal number (or an int field with a non-zero fraction or out of an int's
    range), gets a reason. The
    fields are the trimmed slices, blank as NULL, numeric fields cast.
    """
    end = max(f.start + f.width - 1 for f in fields)
    keep = [f for f in fields if f.name not in skip]
    numeric = [f for f in keep if f.kind != "string"]
    rec = _ident(record_col)
    base = records.selectExpr(
        *[_ident(k) for k in keys],
        f"CASE WHEN endswith({rec}, '\\r') THEN substring({rec}, 1, length({rec}) - 1) ELSE {rec} END AS __r",
    ).where("NOT __r RLIKE '^ *$'")

    def bad(f: Field) -> str:
        pattern = INTEGRAL if f.kind == "int" else DECIMAL
        return f"NOT ({_slice(f)} = '' OR {_slice(f)} RLIKE {_text(pattern)})"

    # Shorter int fields can't leave the range of an int.
    wide = [f for f in numeric if f.kind == "int" and f.width > 9]
    beyond = " ".join(f"WHEN {_slice(f)} <> '' AND try_cast(try_cast({_slice(f)} AS DOUBLE) AS INT) IS NULL "
                      f"THEN {_text('out of range: ' + f.name)}" for f in wide)
    first_bad = f"array_position(array({', '.join(bad(f) for f in numeric)}), true)" if numeric else "0"
    names = f"array({', '.join(_text(f.name) for f in numeric)})"
    flagged = base.selectExpr(*[_ident(k) for k in keys], "__r", f"{first_bad} AS __bad")
    reason = (f"CASE WHEN length(__r) < {end} THEN 'truncated' "
              f"WHEN __bad > 0 THEN concat('not a number: ', element_at({names}, CAST(__bad AS INT))) {beyond} END AS reason")
    values = []
    for f in keep:
        v = f"nullif({_slice(f)}, '')"
        if f.kind == "int":
            v = f"try_cast(try_cast({v} AS DOUBLE) AS INT)"
        elif f.kind == "double":
            v = f"try_cast({v} AS DOUBLE)"
        values.append(f"{v} AS {_ident(f.name)}")
    return flagged.selectExpr(*[_ident(k) for k in keys], reason, *values)


def parse_fixed_width(records: DataFrame, fields: list[Field], *, skip: tuple[str, ...] = ("FILLER",),
                      record_col: str = "record", keys: tuple[str, ...] = ("file_name", "line_no")) -> Parsed:
    """Parse raw records by a layout into good rows and bad records (as two lazy frames).

    Good records give one row with every layout field except ``skip``; bad ones
    give their keys and the reason. Jobs that keep both should use
    :func:`write_parsed`, which parses each record once.
    """
    checked = check_records(records, fields, skip=skip, record_col=record_col, keys=keys)
    names = [f.name for f in fields if f.name not in skip]
    return Parsed(rows=checked.where(F.col("reason").isNull()).select(*names),
                  bad=checked.where(F.col("reason").isNotNull()).select(*keys, "reason"))


def write_parsed(spark: SparkSession, records: DataFrame, fields: list[Field], path: str, *,
                 skip: tuple[str, ...] = ("FILLER",), record_col: str = "record",
                 keys: tuple[str, ...] = ("file_name", "line_no")) -> Parsed:
    """Parse every record once and write one table partitioned by ``status``.

    ``status=parsed`` holds the good records (keys, every kept field);
    ``status=quarantine`` holds the bad ones with their reason. Returns both,
    read back from the written table.
    """
    checked = check_records(spread(records), fields, skip=skip, record_col=record_col, keys=keys)
    staged = checked.withColumn(STATUS, F.when(F.col("reason").isNull(), F.lit(PARSED)).otherwise(F.lit(QUARANTINE)))
    staged.write.mode("errorifexists").partitionBy(STATUS).parquet(path)
    schema = T.StructType(checked.schema.fields + [T.StructField(STATUS, T.StringType())])
    table = spark.read.schema(schema).parquet(path)
    names = [f.name for f in fields if f.name not in skip]
    return Parsed(rows=table.where(F.col(STATUS) == PARSED).select(*keys, *names),
                  bad=table.where(F.col(STATUS) == QUARANTINE).select(*keys, "reason"))
