"""Readers for CSV and Parquet trip files."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.sources.fs import data_files

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"
FOOTERS_AT_ONCE = 16

# CSV options that keep field text exactly as written.
_EXACT_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_TEXT,
    "timestampNTZFormat": TIME_TEXT,
}


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """Read CSV (plain or gzipped) with a header in a fixed typed layout.

    The header must name the layout's columns (checked per file), and a
    value that does not fit its type fails the read instead of becoming NULL.
    Empty fields are NULL.
    """
    return (
        spark.read.schema(schema)
        .options(**_EXACT_TEXT)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(paths if isinstance(paths, str) else list(paths))
    )


def read_csv_untyped(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV with a header, every column as text exactly as written (empty is NULL)."""
    return (
        spark.read.options(**_EXACT_TEXT)
        .option("inferSchema", "false")
        .csv(paths if isinstance(paths, str) else list(paths))
    )


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], sampling_ratio: float = 1.0) -> DataFrame:
    """Read CSV with column types inferred by Spark from a sample of rows."""
    return (
        spark.read.options(**_EXACT_TEXT)
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .csv(paths if isinstance(paths, str) else list(paths))
    )


# Candidate types of a profiled column, narrowest first, with the cast that must succeed.
PROFILE_TYPES = ("int", "bigint", "double", "timestamp")

# Form of every text that parses as int or bigint.  Only such texts are cast to them: a cast that
# fails takes over ten times as long as one that succeeds, and amounts and times would all fail.
_WHOLE_NUMBER = r"^[\x00-\x20\x7F]*[+-]?[0-9]+[\x00-\x20\x7F]*$"


def _parsed(text: Column, data_type: str) -> Column:
    """``text`` as ``data_type``, NULL where it does not parse."""
    value = text.try_cast(data_type)
    return F.when(text.rlike(_WHOLE_NUMBER), value) if data_type in ("int", "bigint") else value


def profile_csv_schema(
    spark: SparkSession, paths: str | Sequence[str], sampling_ratio: float = 1.0, seed: int = 0
) -> DataFrame:
    """Each column's position, name and narrowest type that parses every value, plus DDL.

    Rows are examined in one distributed pass (all of them by default, or a
    ``sampling_ratio`` sample): for every column and candidate type (int,
    bigint, double, timestamp) one conditional count of non-empty values
    that fail to parse.  The first candidate without failures wins;
    otherwise, or when a column has no value, it is a string.
    """
    text = read_csv_untyped(spark, paths)
    if sampling_ratio < 1.0:
        text = text.sample(fraction=sampling_ratio, seed=seed)
    cols = text.columns
    aggs = [F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)]
    for i, c in enumerate(cols):
        for t in PROFILE_TYPES:
            aggs.append(F.count_if(F.col(c).isNotNull() & _parsed(F.col(c), t).isNull()).alias(f"f{i}_{t}"))
    stats = text.agg(*aggs)

    def col_type(i: int):
        expr = F.lit("string")
        for t in reversed(PROFILE_TYPES):
            expr = F.when(F.col(f"f{i}_{t}") == 0, F.lit(t)).otherwise(expr)
        return F.when(F.col(f"n{i}") == 0, F.lit("string")).otherwise(expr)

    columns = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                col_type(i).alias("data_type"),
            )
            for i, c in enumerate(cols)
        ]
    )
    ddl = F.array_join(
        F.transform(
            "columns",
            lambda s: F.concat(F.lit("`"), F.replace(s["column_name"], F.lit("`"), F.lit("``")), F.lit("` "), s["data_type"]),
        ),
        ", ",
    )
    return stats.select(columns.alias("columns")).select(F.inline("columns"), ddl.alias("ddl"))


def read_parquet(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet files, folders or globs; ``columns`` limits the scan."""
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else list(paths)))
    return df.select(*columns) if columns else df


_INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATS = (T.FloatType, T.DoubleType)


def _widen(a: T.DataType, b: T.DataType) -> T.DataType:
    """Common type of a column seen as ``a`` in some files and ``b`` in others."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    numeric = _INTEGERS + _FLOATS
    if isinstance(a, numeric) and isinstance(b, numeric):
        if isinstance(a, _FLOATS) or isinstance(b, _FLOATS):
            return T.DoubleType()
        return T.LongType()
    return T.StringType()


def _footer_schemas(spark: SparkSession, files: list[str]) -> dict[str, T.StructType]:
    """Spark schema of every file, read by Spark from its Parquet footer only, several at a time."""
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return dict(zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True))


def read_parquet_by_name(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Combine Parquet files whose schemas drift, aligning columns by name.

    Names match case-insensitively (the first spelling seen is kept), a
    column missing from a file reads NULL, and a column that is integer in
    some files and floating in others becomes DOUBLE.  Files are grouped by
    schema and each group is read in one scan, so the cost is one scan per
    distinct layout, not per file.
    """
    roots = [paths] if isinstance(paths, str) else list(paths)
    files = [f for r in roots for f in (data_files(spark, r) or [r])]
    groups: dict[str, list[str]] = {}
    schemas: dict[str, T.StructType] = {}
    for f, schema in _footer_schemas(spark, files).items():
        key = schema.json()
        groups.setdefault(key, []).append(f)
        schemas[key] = schema
    canonical: dict[str, str] = {}
    types: dict[str, T.DataType] = {}
    for schema in schemas.values():
        for field in schema.fields:
            name = canonical.setdefault(field.name.lower(), field.name)
            types[name] = _widen(types.get(name, T.NullType()), field.dataType)
    frames = []
    for key, group in groups.items():
        df = spark.read.parquet(*group)
        frames.append(
            df.select(*[F.col(c).cast(types[canonical[c.lower()]]).alias(canonical[c.lower()]) for c in df.columns])
        )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    ordered = list(types)
    return combined.select(*[F.col(c).cast(types[c]).alias(c) for c in ordered])
