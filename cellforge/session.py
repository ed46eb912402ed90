"""Spark session and checkpoint-folder helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "cellforge",
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session configured for the analysis jobs.

    Adaptive query execution is on so that shuffle partition counts and skewed
    joins (one sample can hold a large share of all droplets) are re-planned
    from runtime statistics.  The web UI stays off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.maxPlanStringLength", "200000")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs (Louvain rounds, layout epochs, resumable runs) cut their
    lineage there.  The folder must be on storage every executor can reach, so
    it is never invented here; callers that run locally (tests, examples) set it
    on the session first.
    """
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if jsc_dir:
        return jsc_dir
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder before "
        "running iterative jobs"
    )
