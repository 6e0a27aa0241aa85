"""Spark session utilities: scratch space, caching, local DataFrames and concurrent actions."""

import tempfile
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache, partial, reduce
from threading import Lock
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerflow.specs import TableSpec

# Defaults for warehouse sessions. A load runs many short queries, so planning and compilation overhead matters.
SESSION_DEFAULTS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_LOCAL_SCRATCH_LOCK = Lock()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one using the defaults for any settings the cluster leaves unset."""
    # The configuration can only be read once the JVM is up.
    SparkContext._ensure_initialized()
    conf = SparkConf().setAppName("ledgerflow")
    for name, value in SESSION_DEFAULTS.items():
        conf.setIfMissing(name, value)
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(conf=conf).getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out. It then gets a temporary folder that goes when the process ends.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        with _LOCAL_SCRATCH_LOCK:
            root = _local_scratch().name
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex[:12]}"


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="ledgerflow-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, so they are computed once and survive executor loss."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions are recomputed.

    ``eager`` populates the cache up front, so that concurrent readers don't each compute the rows.
    """
    rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete a query's shuffle files when it ends, instead of at a later garbage collection."""
    return _override_conf(spark, {_SHUFFLE_CLEANUP: "true"})


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce Parquet and Arrow batch sizes, so large rows reach Python in small, reusable buffers."""
    return _override_conf(spark, _SMALL_BATCH_CONF)


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Using Arrow makes it a local relation of known size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class ActionPool(ThreadPoolExecutor):
    """Thread pool for Spark actions. Threads inherit the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession, max_workers: int):
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, action: Callable, /, *args) -> Future:
        return super().submit(inheritable_thread_target(self._spark)(action), *args)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All of them finish before the first error, if any, is raised.
    """
    with ActionPool(spark, max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]


def for_each_table(
    spark: SparkSession, specs: Collection[TableSpec], action: Callable[[Any], Any]
) -> dict[str, Any]:
    """Run an action for several tables concurrently, and return its results by table name."""
    results = run_concurrently(spark, *(partial(action, spec) for spec in specs))
    return {spec.name: result for spec, result in zip(specs, results, strict=True)}
