"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from routeworks.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 6


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may do without the setting. It gets a temporary folder for the life of the
    process, because there all tasks see the same disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="routeworks-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder in the checkpoint directory and delete it when the context exits."""
    folder = new_scratch_path(spark, label)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(
    rows: DataFrame,
    partition_by: str | None = None,
    options: Mapping[str, int] | None = None,
) -> DataFrame:
    """Materialize a DataFrame as Parquet, which gives Spark accurate size statistics for join planning.

    Use this instead of `materialize` in loops: a checkpoint inherits its plan's size estimate, which compounds per iteration.
    """
    staging_path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.options(**options or {}).parquet(staging_path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


def stage_with_counts(rows: DataFrame, *conditions: str) -> tuple[DataFrame, list[int]]:
    """Stage a DataFrame and count the rows matching each condition in the same pass."""
    observation = Observation()
    conditions_by_metric = {
        f"count_{index}": condition for index, condition in enumerate(conditions)
    }
    metric_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions_by_metric.items()
    )
    staged_df = stage(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return staged_df, [metrics[name] for name in conditions_by_metric]


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently. See `materialize`."""
    spark = dfs[0].sparkSession
    get_checkpoint_dir(spark)
    return run_concurrently(spark, *(df.checkpoint for df in dfs))
