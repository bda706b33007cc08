"""Record the physical plan of every action a job runs, not just the plan of the DataFrame it returns."""

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

ACTIONS = ("collect", "toArrow", "count", "isEmpty", "checkpoint")
RECORDING_PROPERTY = "starcast.tests.recording"


def faults(plan: str) -> list[str]:
    """Return the scalability issues in a plan: row-at-a-time Python UDFs, cross joins and unpartitioned windows."""
    issues = re.findall(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    return issues + ["global window"] * ("Window" in plan and "SinglePartition" in plan)


class PlanRecorder:
    """Record the plans of actions per thread. Child threads and streaming queries inherit their parent's recording."""

    def __init__(self, spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
        self.context = spark.sparkContext
        self.plans = defaultdict(list)
        df_class = type(spark.range(0))
        for name in ACTIONS:
            monkeypatch.setattr(df_class, name, self._recorded(getattr(df_class, name)))
        monkeypatch.setattr(
            df_class, "write", property(self._recorded(df_class.write.fget))
        )

    @contextmanager
    def recording(self) -> Iterator[list[str]]:
        self.context.setLocalProperty(RECORDING_PROPERTY, recording_id := uuid4().hex)
        try:
            yield self.plans[recording_id]
        finally:
            self.context.setLocalProperty(RECORDING_PROPERTY, None)
            del self.plans[recording_id]

    def _recorded(self, action):
        def record_and_run(df, *args, **kwargs):
            if recording_id := self.context.getLocalProperty(RECORDING_PROPERTY):
                self.plans[recording_id].append(
                    df._jdf.queryExecution().executedPlan().toString()
                )
            return action(df, *args, **kwargs)

        return record_and_run


@contextmanager
def shuffled_records(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle records written per task, read from an event log."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    counts = []
    conf = (
        jvm.SparkConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_args = (
            "block",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *log_args, conf, context.hadoopConfiguration()
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield counts
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        counts += map(
            int,
            re.findall(
                r'"Shuffle Records Written":(\d+)',
                (Path(log_dir) / "block").read_text(),
            ),
        )
