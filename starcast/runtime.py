"""Spark runtime utilities: shared storage, caching, bounded collects and concurrent actions."""

import math
import os
import pickle
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 6
BYTES_PER_PARAMETER = 100
MAX_COLLECT_ROWS = 2**31 - 2
MAX_RESULT_SIZE_KEY = "spark.driver.maxResultSize"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _SessionConfState:
    """Guards changes to the session config. ``before`` holds the value to restore for each active override.

    Classes are serialised to executors with everything their methods reference, so this must be picklable even
    though no task uses it.
    """

    def __init__(self):
        self.lock = threading.Lock()
        self.before = defaultdict(list)

    def __reduce__(self) -> tuple:
        return _SessionConfState, ()


_SESSION_CONF_STATE = _SessionConfState()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a config value, restoring the original when the last concurrent override exits."""
    with _SESSION_CONF_STATE.lock:
        _SESSION_CONF_STATE.before[spark, name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SESSION_CONF_STATE.lock:
            spark.conf.set(name, _SESSION_CONF_STATE.before[spark, name].pop())


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SESSION_CONF_STATE.lock:
        current_dir = context.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or os.path.normpath(urlparse(configured_dir).path) not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
        elif current_dir is None and context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
        elif current_dir is None:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_shared_dir(spark)}/outputs-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage, clean up its shuffle files and read it back.

    Unlike a checkpoint, the table is compressed, its columns can be pruned, and the optimiser knows its size.
    """
    spark = df.sparkSession
    path = new_scratch_dir(df.sparkSession)
    with _override_conf(spark, SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


class _PickleByValue:
    """Unpickles as the wrapped value even where this package is not installed."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_state(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast model-sized state for as long as a DataFrame uses it."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def shared_value(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast model-sized state for the actions in a ``with`` block and destroy the broadcast on exit."""
    broadcast = broadcast_state(spark, value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilise the cluster."""
    context = spark.sparkContext
    if context.master.split("[")[0] == "local":
        return context.defaultParallelism
    # With dynamic allocation, the currently registered cores underestimate cluster capacity.
    return max(
        context.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def get_max_parallelism(spark: SparkSession) -> float:
    """Return the maximum number of concurrent tasks, or infinity with dynamic allocation.

    A pass that incurs the overhead of a full model per task does not benefit from more tasks than this.
    """
    is_dynamic = (
        spark.sparkContext.getConf()
        .get("spark.dynamicAllocation.enabled", "false")
        .lower()
        == "true"
    )
    return math.inf if is_dynamic else spark.sparkContext.defaultParallelism


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return rows


def collect_parameters(df: DataFrame, description: str) -> list[Row]:
    """Collect one row per model parameter, such as a level or term, limited only by ``spark.driver.maxResultSize``."""
    limit = min(
        _get_max_result_size(df.sparkSession) // BYTES_PER_PARAMETER
        or MAX_COLLECT_ROWS,
        MAX_COLLECT_ROWS,
    )
    return collect_bounded(df, limit, f"{description}; raise {MAX_RESULT_SIZE_KEY}")


def check_result_size(spark: SparkSession, n_bytes: int, description: str) -> None:
    """Raise ``ValueError`` if a matrix exceeds ``spark.driver.maxResultSize``, before it is sent to the driver."""
    if 0 < _get_max_result_size(spark) < n_bytes:
        raise ValueError(
            f"The {description} take {n_bytes:,} bytes; raise {MAX_RESULT_SIZE_KEY} or use fewer features."
        )


def _get_max_result_size(spark: SparkSession) -> int:
    """Return ``spark.driver.maxResultSize`` in bytes, where 0 means unlimited."""
    return spark.sparkContext._jsc.sc().conf().getSizeAsBytes(MAX_RESULT_SIZE_KEY, "1g")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, such as coefficients. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
