"""Sinks: Parquet paths, catalog tables, temporary views and immutable table versions."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                 partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def catalog_table(df: DataFrame, name: str, mode: str = "reuse") -> DataFrame:
    """Create, reuse, extend or replace a named catalog table, and return it.

    ``mode`` is ``reuse`` (create only when missing), ``append`` or ``replace``. A replacement may have
    other columns. Its files are complete in a new folder of the warehouse before the name is moved to
    them, and the files of the table before it stay where they are: readers that started earlier can
    finish, and ``df`` may read the table that it replaces.
    """
    spark = df.sparkSession
    if mode == "reuse":
        if not spark.catalog.tableExists(name):
            df.write.saveAsTable(name)
    elif mode == "append":
        df.write.mode("append").saveAsTable(name)
    elif mode == "replace":
        run = uuid.uuid4().hex
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.replace('.', '/')}-{run}"
        df.write.parquet(path)
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType == "EXTERNAL":
                spark.sql(f"DROP TABLE {name}")
            else:
                # Dropping a managed table would delete its files.
                spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{run}")
        spark.catalog.createTable(name, path, "parquet")
    else:
        raise ValueError(f"mode must be 'reuse', 'append' or 'replace', not {mode!r}")
    return spark.table(name)


def sql_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` and run ``query`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def write_version(df: DataFrame, base: str, version: int) -> str:
    """Write ``df`` as version ``version`` under ``base``; earlier versions stay readable.

    Each version has its own folder, so a job never overwrites the version it reads.
    Writing a version that already exists is an error.
    """
    path = f"{base.rstrip('/')}/version={int(version)}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, base: str, version: int) -> DataFrame:
    """Read back one version written by :func:`write_version`."""
    return spark.read.parquet(f"{base.rstrip('/')}/version={int(version)}")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_new(df: DataFrame, path: str, key: list[str], partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows of ``df`` whose key is not yet stored under ``path``.

    Nothing stored is rewritten or removed: a rerun over the same input, or a restart after a
    stop, appends only the rows still missing, so no row is ever repeated.
    """
    stored = read_if_written(df.sparkSession, path)
    if stored is not None:
        df = df.join(stored.select(*key), key, "left_anti")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
