"""Session settings the jobs rely on, and the shared folder they write into.

Every job reads and writes instants in UTC, so the session time zone is pinned. Adaptive query
execution stays on: it splits the partitions that a hot click or a hot user makes in a join, and
coalesces the many small shuffle partitions of the hourly aggregates.

Jobs that write (marts, raw-table merges, staging of unzipped lines) write below the folder that the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor's work can be recomputed or re-read by another one. Only a local session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings applied by configure(); each one is only set when the session has no value of its own,
# except the time zone, which every computation here depends on.
_ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # A task keeps the files of this many partitions open at once, and sorts its rows by partition only beyond that.
    "spark.sql.maxConcurrentOutputFileWriters": "200",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, make sure adaptive execution is on, and let the JSON line check
    accept an object with a repeated key (the last value wins), as JSON readers do."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    for key, value in _ADAPTIVE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a fresh private folder, which is then registered as
    its checkpoint folder. A cluster session without it is refused, because a folder on one machine
    is not visible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="clickmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job that writes."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and continue from the written copy.

    Used where a plan reads the same expensive rows twice (for example a join result that feeds both
    an aggregate and a join back to itself); it also cuts the lineage, so a lost executor recomputes
    from the files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent Spark actions (such as writes of different tables) as concurrent jobs.

    Each task is a function of no arguments. The jobs share the executors, so several small writes
    finish in about the time of the largest; an exception in any task is raised here.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(tasks) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def store_rows(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the checkpoint root and read it back.

    Unlike ``materialize`` the copy is columnar, so later steps read only the columns they need. The
    folder stays as long as its rows may be read, which is until the session ends; a lifecycle rule on
    the checkpoint folder removes old ones.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
