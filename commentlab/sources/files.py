"""File and directory utilities for any Hadoop-compatible file system."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from commentlab.sources.jvm import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
FINISHED_MARKER = "_FINISHED"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, before any expensive work starts."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists; choose a new output path")


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not exist."""
    require_path_absent(spark, target)
    file_system, source_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker. Unlike ``_SUCCESS``, it cannot be disabled by cluster config."""
    touch(spark, f"{folder}/{FINISHED_MARKER}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the completion marker written by ``mark_finished``."""
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory (``spark.checkpoint.dir``)."""
    return f"{_get_shared_dir(spark)}/commentlab/{purpose}-{uuid.uuid4().hex}"


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_scratch_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory.

    Unlike a checkpoint, the result has size statistics. It may be read at any point while the
    application runs, so its files are only deleted on exit.
    """
    scratch_path = new_scratch_path(df.sparkSession, "table")
    materialized = materialize_parquet(df, scratch_path)
    file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, scratch_path)
    file_system.deleteOnExit(hadoop_path)
    return materialized


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared directory unless one is already set."""
    shared_dir = _get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the configured shared directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="commentlab-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")
