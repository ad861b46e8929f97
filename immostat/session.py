"""Session helpers: where lineage cuts and scratch tables go."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A session without one gets a fresh local folder, but only in local mode:
    on a cluster a machine-local folder would lose checkpoints with the
    executor, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        configured = tempfile.mkdtemp(prefix="immostat-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path or path.startswith(("hdfs:", "s3a:", "gs:", "abfs:")):
        return None
    return path


def open_file(path: str):
    """A seekable file to read in binary, on any storage that Arrow reaches."""
    from pyarrow import fs

    if (local := local_path(path)) is not None:
        return open(local, "rb")
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def table_path(sf_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


# Largest side, in rows, that a join may broadcast after counting it.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df, max_rows: int = BROADCAST_MAX_ROWS):
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Counts ``df`` first (callers pass a saved or cheap table), so the
    broadcast size is proven, not guessed. Beyond the bound the join stays a
    shuffle join, where adaptive execution splits skewed partitions.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


class persisted:
    """Context manager keeping a DataFrame cached (memory, spilling to disk)
    while several passes read it, and releasing it afterwards.

    A DataFrame that is already cached is left as its owner set it.
    """

    def __init__(self, df):
        self.df = df
        self._owned = False

    def __enter__(self):
        from pyspark import StorageLevel

        if self.df.storageLevel == StorageLevel(False, False, False, False, 1):
            self.df = self.df.persist(StorageLevel.MEMORY_AND_DISK)
            self._owned = True
        return self.df

    def __exit__(self, *exc):
        if self._owned:
            self.df.unpersist()
        return False
