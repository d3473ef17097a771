"""Disk use of jobs that run in several steps."""

from __future__ import annotations

from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_shuffles_early(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of each step of this session when the step ends.

    Steps hand over checkpoints, so their shuffle files are of no more use; by
    default they would stay until the driver collects its garbage.
    """
    spark.conf.set(_CLEANUP, "true")
