"""Session construction and the shared work folder."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Independent table writes submitted side by side from driver threads.
PARALLEL_WRITES = 4

# Settings every strata job relies on: adaptive execution (runtime join
# strategy, partition coalescing, skew splitting), UTC wall clocks and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app: str = "strata",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for strata jobs."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Jobs that need scratch tables, stream checkpoints or lineage cuts write
    below it.  It must be set (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); a machine-local default would break
    as soon as work moves between executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running strata jobs"
        )
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the work root for one job run."""
    return f"{work_root(spark)}/strata-{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write a frame as Parquet and return a reader of the files.

    Cuts the lineage like ``checkpoint()`` does.  A checkpointed frame also
    carries the constraints that the optimizer inferred, which multiply in
    iterative jobs until planning exhausts the driver; a file carries none.
    """
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the work root if nothing else did."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def ship_by_value(module_name: str) -> None:
    """Serialise the named module's functions into each task instead of by import path.

    Pandas UDFs and state functions defined in that module then run on
    executors whose Python path lacks the strata package (a cluster where
    only the driver has it, or workers started outside the project folder).
    Keep such modules small: their task-side functions travel with every task.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(jobs: list[Callable[[], T]], max_parallel: int = PARALLEL_WRITES) -> list[T]:
    """Run independent Spark jobs from a few driver threads; results in job order.

    Spark schedules jobs from several threads side by side, so a table too
    small to fill the cluster no longer leaves it idle while it is written,
    and the driver-side work of one job (planning, listing, committing)
    overlaps the tasks of another.  Every job runs to its end; the first
    failure is raised afterwards.
    """
    if len(jobs) <= 1 or max_parallel <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = [pool.submit(job) for job in jobs]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]
