"""Collect task metrics for a block of code from Spark's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with task metrics when the block exits.

    ``rows_read`` is the total number of input records, and ``bytes_held`` is the highest peak
    execution memory of any task.
    """
    usage = Counter()
    with TemporaryDirectory() as folder:
        with _logging_events(spark, Path(folder)):
            yield usage
        (log_file,) = Path(folder).glob("events*")
        for event in map(json.loads, log_file.read_bytes().splitlines()):
            if metrics := event.get("Task Metrics"):
                usage["rows_read"] += metrics["Input Metrics"]["Records Read"]
                usage["bytes_held"] = max(
                    usage["bytes_held"], metrics["Peak Execution Memory"]
                )


@contextmanager
def _logging_events(spark: SparkSession, folder: Path) -> Iterator[None]:
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
