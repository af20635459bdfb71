"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Bytecode size above which HotSpot never JIT-compiles a method.
_JIT_METHOD_LIMIT = "8000"
_SPARK_DEFAULT_METHOD_LIMIT = "65535"


def prepare_session(spark: SparkSession) -> None:
    """Times are reported in UTC; dates become UTC midnight.

    Also keeps generated code JIT-compilable: the offer parser's projections
    are wide, and a whole-stage method larger than HotSpot's 8000-byte limit
    would run interpreted. Above the limit Spark generates code per operator
    instead. A value the user has set is left alone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(limit_key, _SPARK_DEFAULT_METHOD_LIMIT) == _SPARK_DEFAULT_METHOD_LIMIT:
        spark.conf.set(limit_key, _JIT_METHOD_LIMIT)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, which is then recorded
    in the session so that every job of the run shares it.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="farelens-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def enable_checkpoints(spark: SparkSession) -> None:
    """Points ``DataFrame.checkpoint`` at the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """A path and its file system, as the cluster's storage settings define it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


_temporary: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the settled tables made inside the block when it ends.

    For work that long-running jobs repeat; results must be written before the end.
    """
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in made:
            path, files = hadoop_path(spark, folder)
            files.delete(path, True)
            files.cancelDeleteOnExit(path)


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps neither repeat its work nor depend on an executor that may be
    lost, and Spark knows its true size when it chooses between join strategies.
    The folder is removed at the end of the ``temporary_tables`` block around the
    call, or else when the session's JVM ends.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    df.write.parquet(folder)
    path, files = hadoop_path(spark, folder)
    files.deleteOnExit(path)
    if (made := _temporary.get()) is not None:
        made.append(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
        if value:
            # The context's folder is a per-application subfolder of the named root.
            value = os.path.dirname(value.rstrip("/"))
    return value or None
