"""File outputs: balanced Parquet rewrites, CSV exports and output statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def write_parquet(df: DataFrame, path: str, n_files: int | None = None, mode: str = "overwrite") -> None:
    """Write Parquet, optionally as exactly ``n_files`` files of balanced row counts.

    ``repartition(n)`` deals rows round-robin, so file row counts differ by
    at most one, and the upstream scan keeps its full parallelism.
    """
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).parquet(path)


def export_csv(df: DataFrame, path: str, n_files: int | None = 1) -> None:
    """Export CSV with a header, overwriting ``path``.

    Field text is written as is (no trimming), NULL as an empty field, text
    with separators or quotes quoted, times as ``yyyy-MM-dd HH:mm:ss``.
    """
    out = df.repartition(n_files) if n_files else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TIME_TEXT)
        .option("timestampNTZFormat", TIME_TEXT)
        .csv(path)
    )


def file_size_stats(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files under ``path`` and their mean size in MiB.

    Only file metadata is read (the ``binaryFile`` source does not load
    contents when only ``length`` is used).  Names starting with ``_`` or
    ``.`` (markers, checksums) are not data files.  An empty folder gives 0
    files and a NULL mean.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
        .where(~F.regexp_extract("path", r"([^/]*)$", 1).rlike(r"^[_.]"))
    )
    return files.agg(
        F.count(F.lit(1)).alias("file_count"),
        (F.avg("length") / F.lit(1048576.0)).alias("avg_size_mib"),
    )
