"""Collect a job's shuffle metrics from the Spark event log."""

import json
import tempfile
from collections import Counter
from pathlib import Path

from caremill.session import session_settings


def run_with_shuffle_metrics(spark, job):
    """Run ``job`` with auto broadcast joins disabled. Return its result and the records written per shuffle stage."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            with session_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ):
                result = job()
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        records_by_stage = Counter()
        for event in map(json.loads, Path(log_dir, "job").read_text().splitlines()):
            if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_by_stage[event["Stage ID"]] += event["Task Metrics"][
                    "Shuffle Write Metrics"
                ]["Shuffle Records Written"]
    return result, [count for count in records_by_stage.values() if count]
