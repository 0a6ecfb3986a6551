"""Session settings and the shared folder that jobs write into.

Jobs that write tables, checkpoints or stream state put them under the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  On a cluster nothing is written to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job on this library expects; ``recommended_conf`` lists them so a
# deployment can pass them to its session builder.  Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions (a product
# or buyer holding a large share of rows) and rebalances day-partitioned
# writes; with it on, the shuffle partition count is an upper bound sized for
# the largest stage (about 256 MB per partition), not a per-job tuning knob.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 << 20) -> int:
    """A shuffle partition count for ``input_bytes`` of input, at least 200."""
    return max(200, -(-input_bytes // partition_bytes))


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    A local-mode session without the setting (a test or a laptop run, where
    every task shares one machine) gets a new temporary folder; a cluster
    session without it is refused, since a machine-local folder would not be
    seen by the other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def fresh_name(label: str) -> str:
    """A new name for one run's database or folder."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run's files."""
    return f"{shared_dir(spark)}/salesmart/{fresh_name(label)}"
