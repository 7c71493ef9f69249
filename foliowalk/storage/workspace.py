"""Manage the shared checkpoint directory and the tables materialized there to truncate lineage."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliowalk.storage.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

log = logging.getLogger(__name__)
_temporary_paths: ContextVar[list[str] | None] = ContextVar(
    "temporary_steps", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="foliowalk-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/foliowalk-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def save_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path, mode="error", partitionBy=partition_by)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, so it is computed once and survives executor loss."""
    path = scratch_path(df.sparkSession, "step")
    saved_df = save_parquet(df, path, partition_by)
    if (temp_paths := _temporary_paths.get()) is not None:
        temp_paths.append(path)
    return saved_df


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` created within this context.

    Streaming queries wrap each micro-batch in this to prevent unbounded growth of the checkpoint directory.
    """
    temp_paths: list[str] = []
    token = _temporary_paths.set(temp_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in temp_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def save_report(df: DataFrame, path: str, description: str) -> DataFrame:
    """Save rows that need manual review, and log a warning if there are any."""
    observation = Observation()
    report = save_parquet(df.observe(observation, count("*").alias("n_rows")), path)
    if n_rows := observation.get["n_rows"]:
        log.warning("%d %s; see %s", n_rows, description, path)
    return report


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a local relation from a few rows, such as settings, so the optimizer has an accurate size estimate."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
