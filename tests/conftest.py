"""Shared fixtures, including the Spark session and synthetic tables."""

import inspect
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest

from starcast.catalogue import JOBS
from starcast.session import build_session
from starcast.sources.outputs import OutputFolder
from tests.support.made_up import make_tables, write_tables
from tests.support.plans import PlanRecorder, faults


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # On tables this small, JIT optimisation and TCP latency take longer than the queries themselves.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    )
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables():
    """Return a fresh copy of the synthetic table rows that a test can safely modify."""
    return make_tables()


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    """Write the synthetic tables and return their data directory."""
    return write_tables(tmp_path_factory.mktemp("made_up"), make_tables())


@dataclass(frozen=True)
class JobResult:
    """The result and stored outputs of a job run, with any violations found in its executed query plans."""

    table: pa.Table
    plan: str
    outputs: OutputFolder
    faults: list[str]

    def frame(self, *index: str) -> pd.DataFrame:
        pdf = self.table.to_pandas()
        return (
            pdf.set_index(list(index), verify_integrity=True).sort_index()
            if index
            else pdf
        )

    def tuples(self) -> list[tuple]:
        return sorted(tuple(row.values()) for row in self.table.to_pylist())


@pytest.fixture(scope="session")
def recorder(spark):
    with pytest.MonkeyPatch.context() as patch:
        yield PlanRecorder(spark, patch)


@pytest.fixture(scope="session")
def job(spark, made_up, recorder, tmp_path_factory):
    """Return a function that runs a job by name (on the synthetic tables by default), caching results per session."""

    @cache
    def run_job(name: str, folder: str) -> JobResult:
        out_dir = str(tmp_path_factory.mktemp(name))
        accepts_out_dir = "out_dir" in inspect.signature(JOBS[name]).parameters
        with recorder.recording() as plans:
            df = (
                JOBS[name](spark, folder, out_dir)
                if accepts_out_dir
                else JOBS[name](spark, folder)
            )
            table = df.toArrow()
        violations = [violation for plan in plans for violation in faults(plan)]
        return JobResult(
            table,
            df._jdf.queryExecution().toString(),
            OutputFolder(spark, out_dir),
            violations,
        )

    return lambda name, folder=made_up: run_job(name, str(folder))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
