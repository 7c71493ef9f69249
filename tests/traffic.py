"""Test helpers that measure data volume through the driver, Python workers, scans and shuffles."""

import json
import pickle
from contextlib import contextmanager
from types import SimpleNamespace
from unittest.mock import patch
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql.classic.dataframe import DataFrame

from foliowalk.operators.lanes import BUCKET_COLUMN


@contextmanager
def through_driver_at_most(n_bytes):
    """Assert that the block's ``toArrow`` results and Python broadcast variables each total at most ``n_bytes``."""
    original_to_arrow = DataFrame.toArrow
    original_broadcast = SparkContext.broadcast
    collected_sizes = []
    broadcast_sizes = []

    def tracked_to_arrow(df):
        table = original_to_arrow(df)
        collected_sizes.append(table.nbytes)
        return table

    def tracked_broadcast(sc, value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(sc, value)

    with patch.object(DataFrame, "toArrow", tracked_to_arrow), patch.object(
        SparkContext, "broadcast", tracked_broadcast
    ):
        yield
    assert (
        sum(collected_sizes) <= n_bytes and sum(broadcast_sizes) <= n_bytes
    ), f"collected {collected_sizes}, broadcast {broadcast_sizes}"


@contextmanager
def bytes_into_lanes(spark):
    """Yield an accumulator of bytes sent to Python workers by ``mapInArrow`` on DataFrames with ``BUCKET_COLUMN``."""
    original_map_in_arrow = DataFrame.mapInArrow
    total_bytes = spark.sparkContext.accumulator(0)

    def track_batch_bytes(batches):
        for batch in batches:
            total_bytes.add(batch.nbytes)
            yield batch

    def tracked_map_in_arrow(df, func, schema):
        wrapped_func = (
            (lambda batches: func(track_batch_bytes(batches)))
            if BUCKET_COLUMN in df.columns
            else func
        )
        return original_map_in_arrow(df, wrapped_func, schema)

    with patch.object(DataFrame, "mapInArrow", tracked_map_in_arrow):
        yield total_bytes


@contextmanager
def task_totals(spark, folder):
    """Aggregate the block's task metrics from a Spark event log written to ``folder``.

    The yielded object's ``rows_read`` and ``shuffle_bytes`` are only set after the block exits.
    """
    scala_sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = f"events-{uuid4().hex}"
    log_conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        scala_sc.hadoopConfiguration(),
    )
    scala_sc.listenerBus().waitUntilEmpty()
    listener.start()
    scala_sc.addSparkListener(listener)
    try:
        yield (totals := SimpleNamespace())
    finally:
        scala_sc.listenerBus().waitUntilEmpty()
        scala_sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / log_name).read_text().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    totals.rows_read = sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    )
    totals.shuffle_bytes = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
