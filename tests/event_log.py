"""Capture task metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_metrics(spark: SparkSession, folder: str) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the metrics of every task run in the block."""
    log_dir = Path(folder, "events")
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "test", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metrics = []
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(
        json.loads, (log_dir / "test").read_text(encoding="utf-8").splitlines()
    )
    metrics.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)
