"""Spark session construction and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    app_name: str = "tempora",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` and ``shuffle_partitions`` are only set when given, so a
    cluster submission keeps its own values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def kept_rows() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that persists rows until the block ends."""
    held: list[DataFrame] = []

    def keep(rows: DataFrame) -> DataFrame:
        held.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return held[-1]

    try:
        yield keep
    finally:
        for rows in held:
            rows.unpersist()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without one gets a fresh folder, also set as the checkpoint
    directory. A cluster needs the setting: its machines see no common local
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tempora-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint root for one run; the first write creates it."""
    return f"{checkpoint_root(spark)}/tempora/{name}-{uuid.uuid4().hex}"


def computed(spark: SparkSession, name: str, make: Callable[[Callable[[DataFrame], DataFrame]], DataFrame]) -> DataFrame:
    """The rows of ``make(keep)``, computed at once and read from a new work folder.

    ``make`` passes rows that it reads more than once to ``keep``, which holds them
    until the result is written. Without that, each reading computes them anew.
    """
    path = work_dir(spark, name)
    with kept_rows() as keep:
        rows = make(keep)
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
