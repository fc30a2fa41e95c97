"""Tables kept as numbered versions under one folder.

A new version is written whole into ``<root>/v=<n>``, and only then is a small
record of it added to ``<root>/_versions``. The greatest recorded version is
the current one, so readers see either the old version or the new one, never a
half-written table. No record or version is ever replaced: a write that stops
part-way leaves an unrecorded folder, and the next write takes a later number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD_SCHEMA = "version INT"


def current_version(spark: SparkSession, root: str) -> int | None:
    """The greatest recorded version, or None for a new table."""
    try:
        records = spark.read.schema(_RECORD_SCHEMA).json(f"{root}/_versions")
        return records.agg(F.max("version")).first()[0]
    except AnalysisException:
        return None


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version's rows."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no table version under {root}")
    return spark.read.parquet(version_path(root, version))


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root`` and make it
    current; returns the new version number."""
    return _add_version(df.sparkSession, {"": df}, root)


def write_tables(tables: Mapping[str, DataFrame], root: str) -> int:
    """Write several tables that belong together as the next version at ``root``,
    each into a folder of its name, and make all of them current at once."""
    spark = next(iter(tables.values())).sparkSession
    return _add_version(spark, {f"/{name}": df for name, df in tables.items()}, root)


def _add_version(spark: SparkSession, parts: Mapping[str, DataFrame], root: str) -> int:
    version = (current_version(spark, root) or 0) + 1
    (first, df), *others = parts.items()
    while True:
        try:
            df.write.mode("errorifexists").parquet(version_path(root, version) + first)
            break
        except AnalysisException as taken:
            if taken.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            version += 1
    for name, other in others:
        other.write.mode("errorifexists").parquet(version_path(root, version) + name)
    spark.createDataFrame([(version,)], _RECORD_SCHEMA).coalesce(1).write.mode("append").json(
        f"{root}/_versions"
    )
    return version
