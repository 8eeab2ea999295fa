"""Session construction and the shared work folder used by jobs that write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.ui.enabled": "false",
}
# Applied only when this library starts the JVM itself (tests, local runs).
LOCAL_CONF = {
    "spark.driver.memory": "12g",
    "spark.sql.shuffle.partitions": "8",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    UTC session time, AQE with skew-join splitting, dynamic partition
    overwrite (so a merge rewrites only the partitions it touches) and the
    legacy Java charsets needed to decode cp1251 text.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local = {**LOCAL_CONF} if (master or "").startswith("local") else {}
    for key, value in {**DEFAULT_CONF, **local, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library relies on to a given session."""
    for key in ("spark.sql.sources.partitionOverwriteMode", "spark.sql.legacy.javaCharsets"):
        spark.conf.set(key, DEFAULT_CONF[key])
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no such setting a fresh temporary folder is
    registered instead; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run inside as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def scratch_schema(spark: SparkSession, job: str) -> Iterator[str]:
    """Name of a new schema under the shared root, dropped with the files of its tables when the block ends."""
    name = f"tessera_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{work_dir(spark, job)}'")
    try:
        yield name
    finally:
        spark.sql(f"DROP SCHEMA {name} CASCADE")


def stored_table(frame: DataFrame, name: str, bucket: str | None = None) -> DataFrame:
    """Write ``frame`` as table ``name`` of a scratch schema and read it back.

    With ``bucket``, joins on that column then move only the other side.
    """
    spark, writer = frame.sparkSession, frame.write
    if bucket:
        writer = writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), bucket)
    with shuffles_removed(spark):
        writer.saveAsTable(name)
    return spark.table(name)


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back, so that nothing computes it again.

    Unlike a cached table it survives the loss of executors, and the planner knows its size.
    """
    path = work_dir(frame.sparkSession, job)
    with shuffles_removed(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
