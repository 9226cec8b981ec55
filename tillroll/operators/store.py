"""Writing jobs' results as tables in a folder.

A versioned table is a folder with one sub-folder per version and a small
log of committed versions.  A version becomes visible only after its data is
fully written and its log entry appended, so readers and re-runs never see a
half-written version.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_existing(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is no such path.

    Any other error is raised: a table that can't be read just now must not
    pass for one that doesn't exist yet.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_rows(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    """Adds a few rows to the Parquet table at ``path`` as one file, so that readers see all of them or none.

    The rows are literals of the plan, which is much quicker than sending them through a Python worker.
    """
    fields = T.StructType.fromDDL(schema).fields
    structs = [F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, fields, strict=True)])
               for row in rows]
    spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs))).write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def _log_path(root: str) -> str:
    return posixpath.join(root, "_versions")


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version of the table at ``root``."""
    log = read_existing(spark, _log_path(root), "version bigint")
    return None if log is None else log.agg(F.max("version")).first()[0]


def version_path(root: str, version: int) -> str:
    return posixpath.join(root, f"version={version}")


def write_version(df: DataFrame, root: str) -> int:
    """Writes ``df`` as the next version of the table at ``root`` and commits it."""
    spark = df.sparkSession
    current = latest_version(spark, root)
    version = 0 if current is None else current + 1
    df.write.mode("overwrite").parquet(version_path(root, version))
    (spark.createDataFrame([(version,)], "version bigint")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(_log_path(root)))
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Reads ``version`` (default: the latest committed) of the table at ``root``."""
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(version_path(root, version))


def write_clustered(df: DataFrame, path: str, column: str, files: int) -> str:
    """Writes ``df`` as about ``files`` Parquet files, each holding one range of
    ``column`` and sorted by it.

    Every file and row group then covers a narrow range of ``column``, so a
    filter on it (a period of order dates, say) is answered from Parquet
    statistics without reading the other files; the query needs no change.
    """
    (df.repartitionByRange(files, column).sortWithinPartitions(column)
     .write.mode("overwrite").parquet(path))
    return path
