"""Session helpers: the shared folder for checkpoints and job output.

Jobs that cut lineage or write intermediate files use the folder the cluster
names in ``spark.checkpoint.dir``.  Only when it is unset and Spark runs in
local mode (tests, a laptop) does the package create a private folder, since a
machine-local folder is useless to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir`` or,
    in local mode only, a fresh private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadweave-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def shared_table(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back: cuts lineage, survives lost
    executors, and tells the planner the true size."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
