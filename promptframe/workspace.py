"""Shared working storage that is accessible from every node and survives executor loss.

All data is stored under ``spark.checkpoint.dir``. Each run writes to unique paths and never
cleans up, so configure a retention policy for that directory.
"""

import re
import tempfile
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared working directory.

    Local sessions fall back to a temporary directory. Clusters must configure one explicitly.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all nodes share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="promptframe-"))
        shared_dir = spark.sparkContext.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/promptframe/{_unique_name(purpose)}"


def create_temp_namespace(spark: SparkSession, purpose: str) -> str:
    """Create an empty catalog namespace whose tables are stored under the shared directory."""
    namespace = _unique_name(purpose)
    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION :path",
        {"path": new_work_dir(spark, purpose)},
    )
    return namespace


def new_table_name(spark: SparkSession, table: str) -> str:
    """Create a dedicated namespace for ``table`` and return the qualified table name."""
    return f"{create_temp_namespace(spark, table)}.{table}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputation on reuse or executor loss."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def arrow_file_system(address: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and path, for code without a SparkSession."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def create_marker_file(spark: SparkSession, address: str) -> None:
    """Create an empty file if it does not already exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(address)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(path)


def _unique_name(purpose: str) -> str:
    return f"{purpose}_{uuid.uuid4().hex[:12]}"
