"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Report plans carry many aliased metric columns; inferring constraints over all
    # alias combinations costs more than the few null filters it would add.
    "spark.sql.constraintPropagation.enabled": "false",
}

LOCAL_CONF = {
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "formtally", **conf: str) -> SparkSession:
    """Get or create a session with the settings the jobs rely on (UTC, adaptive
    execution with skew-join splitting, dynamic partition overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    local = {**LOCAL_CONF} if (master or "").startswith("local") else {}
    for key, value in {**DEFAULT_CONF, **local, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs: ``spark.checkpoint.dir``.

    A local-mode session without one gets a fresh temporary folder; a cluster
    session without one is an error, as a machine-local folder would not be
    shared by the executors."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="formtally-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.conf.get("spark.checkpoint.dir").rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Spark's own readers see them."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def move_file(spark: SparkSession, source, target, overwrite: bool) -> None:
    """Move a file in one step; an existing target is replaced or an error."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE if overwrite else rename.NONE
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    source, target = (path.getFileSystem(configuration).makeQualified(path) for path in (source, target))
    hadoop.FileContext.getFileContext(target.toUri(), configuration).rename(source, target, options)


_run_dirs: dict[str, str] = {}


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run's tables.

    All of an application's tables lie in one folder, which goes when its driver ends."""
    run = spark.sparkContext.applicationId
    if run not in _run_dirs:
        folder = f"{work_dir(spark)}/run-{uuid.uuid4().hex[:12]}"
        place, files = hadoop_path(spark, folder)
        files.mkdirs(place)
        files.deleteOnExit(place)
        _run_dirs[run] = folder
    return f"{_run_dirs[run]}/{name}-{uuid.uuid4().hex[:12]}"


def kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` computed once into one of the run's tables, for whoever reads them several times."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
