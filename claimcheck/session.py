"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(master: str | None = None, app: str = "claimcheck",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster the master and resources come from spark-submit; the values
    set here are the ones the jobs rely on: adaptive query execution with
    partition coalescing and skew-join splitting, Arrow for pandas batches,
    and no web UI.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions",
                                 str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_WORK: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, saved models and stage outputs.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is read
    from the session and used as it is.  Only a session in local mode may
    leave it unset: a fresh folder is then made for this process and
    registered as the checkpoint folder.  On a cluster that would scatter the
    files over the executors' own disks, so it is an error there.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    key = id(sc)
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="claimcheck-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return _LOCAL_WORK[key]


def sub_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the work folder (not created here)."""
    return os.path.join(work_dir(spark), *parts)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Used where one derived table feeds several steps: each of them then scans
    only the columns it needs from the written copy instead of recomputing
    it, and the copy survives the loss of executors.  It is removed when the
    application ends.
    """
    spark = df.sparkSession
    path = sub_dir(spark, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    fs, p = _fs(spark, path)
    fs.deleteOnExit(p)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(work: Callable[[Item], Result], items: Iterable[Item], at_once: int = 4) -> list[Result]:
    """``work`` of every item, in order; up to ``at_once`` items run their Spark jobs at the same time.

    Small jobs, such as the steps of an optimiser, leave most of a cluster
    idle; several of them fill it.
    """
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(work, items))


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a table that this run has written and no longer reads."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent).

    Goes through the Hadoop file system of the path, so shared cluster
    storage works the same as a local folder.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Switch the session's state store to RocksDB unless one is chosen.

    Map state needs it, and it keeps large state off the JVM heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def files_signature(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of every file below ``path``.

    Changes whenever a file is added, replaced or removed; used to tell
    whether saved results still belong to their input.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return f"{path}:absent"
    out = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        s = files.next()
        out.append(f"{s.getPath().toString()}:{s.getLen()}:{s.getModificationTime()}")
    return ";".join(sorted(out))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a stage marker, a config) in one go."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
