"""Typed reads of the yearly person files, the linkage file and the codebook.

A yearly file may store codes as int32, int64 or integral doubles. Columns are read
as stored and cast to their declared type in the scan's projection. A value that
isn't a whole number within the range of int fails the job. That check costs no
extra pass, and only the columns a job uses are read and checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strataflow import layout
from strataflow.functions.names import harmonize_name


def file_schema(spark: SparkSession, path: str) -> T.StructType:
    """Schema stored in a Parquet file or folder (read from the footer only)."""
    return spark.read.parquet(path).schema


def file_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names stored in a Parquet file or folder."""
    return file_schema(spark, path).names


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _checked_int_sql(name: str) -> str:
    """SQL text that casts one stored column to int and fails the job on a value that
    isn't a whole number of that range. NULL stays NULL."""
    q = _ident(name)
    msg = f"column {name}: value is not an int".replace("\\", "\\\\").replace("'", "\\'")
    return f"CASE WHEN {q} IS NULL OR try_cast({q} AS INT) = {q} THEN try_cast({q} AS INT) ELSE raise_error('{msg}') END"


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType)


def _typed_read(spark: SparkSession, path: str, declared: dict[str, T.DataType],
                names: dict[str, str] | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Read a Parquet file and give its columns their declared types.

    Columns are read as they are stored (int32, int64, floating or decimal) and cast
    in the scan's projection; a cast to int that could lose something is checked.
    ``names`` maps each output column to the stored column it comes from (default:
    every declared column, same name); ``extra`` adds SQL expressions to the same
    projection. The projection is given as SQL text in one call, which keeps building
    a wide read cheap.
    """
    stored = {f.name: f.dataType for f in file_schema(spark, path)}
    raw = spark.read.schema(T.StructType([T.StructField(n, stored[n]) for n in declared])).parquet(path)
    exprs = []
    for out, src in (names if names is not None else {n: n for n in declared}).items():
        kind = declared[src]
        if stored[src] == kind:
            value = _ident(src)
        elif isinstance(kind, T.IntegerType) and not isinstance(stored[src], _INTEGRAL):
            value = _checked_int_sql(src)
        else:
            value = f"CAST({_ident(src)} AS {kind.simpleString()})"
        exprs.append(f"{value} AS {_ident(out)}")
    return raw.selectExpr(*exprs, *extra)


def declared_type(name: str, yy: str) -> T.DataType:
    """Declared type of a raw column: string id, double money/weights/poverty, else int."""
    if name == "DUPERSID":
        return T.StringType()
    if layout.is_double_harmonized(harmonize_name(name, yy)):
        return T.DoubleType()
    return T.IntegerType()


def scan_year_file(spark: SparkSession, path: str, year: str | int) -> DataFrame:
    """Every column of one yearly file under its own name, with its declared type.

    Repeats stay; NULL stays NULL. A value that is not integral where int is
    declared fails the job when the column is evaluated.
    """
    yy = layout.yy(year)
    declared = {n: declared_type(n, yy) for n in file_columns(spark, path)}
    return _typed_read(spark, path, declared)


def missing_required(columns: list[str], year: str | int) -> list[str]:
    """Required named or monthly columns absent from a column list."""
    present = set(columns)
    return [c for c in layout.required_columns(year) if c not in present]


def harmonize_year(df: DataFrame, year: str | int) -> DataFrame:
    """Keep the 61 named and 96 monthly columns of one typed yearly file, drop the
    year from their names, add ``meps_year`` as text, and order columns canonically.

    Raises ValueError when a required column is missing.
    """
    missing = missing_required(df.columns, year)
    if missing:
        raise ValueError(f"year {year}: missing required columns {missing}")
    yy = layout.yy(year)
    named = set(layout.named_columns(year))
    keep = [c for c in df.columns if c in named or layout.matches_monthly(c)]
    renamed = {c: harmonize_name(c, yy) for c in keep}
    out = df.select(*[F.col(c).alias(renamed[c]) for c in keep]).withColumn("meps_year", F.lit(str(year)))
    return out.select(*layout.canonical_columns())


def read_year_file(spark: SparkSession, path: str, year: str | int) -> DataFrame:
    """Typed, harmonized person-year rows of one yearly file (repeats kept).

    The same rows as ``harmonize_year(scan_year_file(...))``, read with one
    projection that types, renames and orders the kept columns and adds the year.
    Raises ValueError when a required column is missing.
    """
    yy = layout.yy(year)
    stored = file_columns(spark, path)
    missing = missing_required(stored, year)
    if missing:
        raise ValueError(f"year {year}: missing required columns {missing}")
    named = set(layout.named_columns(year))
    keep = [c for c in stored if c in named or layout.matches_monthly(c)]
    source = {harmonize_name(c, yy): c for c in keep}
    declared = {c: declared_type(c, yy) for c in keep}
    order = [c for c in layout.canonical_columns() if c != "meps_year"]
    at = layout.canonical_columns().index("meps_year")
    df = _typed_read(spark, path, declared, {c: source[c] for c in order}, (f"'{int(year)}' AS meps_year",))
    cols = df.columns
    return df.select(*cols[:at], "meps_year", *[c for c in cols[at:] if c != "meps_year"])


LINKAGE_SCHEMA = T.StructType(
    [
        T.StructField("DUPERSID", T.StringType()),
        T.StructField("PANEL", T.IntegerType()),
        T.StructField("STRA9622", T.IntegerType()),
        T.StructField("PSU9622", T.IntegerType()),
    ]
)


def read_linkage(spark: SparkSession, path: str) -> DataFrame:
    """The cross-year design file: DUPERSID, PANEL, pooled stratum and PSU, names untouched."""
    return _typed_read(spark, path, {f.name: f.dataType for f in LINKAGE_SCHEMA})


CODEBOOK_SCHEMA = T.StructType(
    [
        T.StructField("meps_year", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)


def read_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Value labels per year: meps_year, variable (harmonized name), code, label."""
    return _typed_read(spark, path, {f.name: f.dataType for f in CODEBOOK_SCHEMA})
