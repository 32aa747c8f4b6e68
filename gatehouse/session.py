"""Spark session settings and the shared output folder of jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join splitting and runtime
# broadcast choice), UTC for the NTZ timestamps, and Arrow for the pandas UDFs.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "gatehouse", **settings: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **settings}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a local master with no folder configured, a fresh local folder is created and set, so that
    single-machine runs work; on a cluster the setting is required, since a machine-local folder
    would not survive the loss of an executor.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write")
        root = tempfile.mkdtemp(prefix="gatehouse-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once into the shared checkpoint folder, which is set first if it is not yet."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "gatehouse-runs", job, uuid.uuid4().hex)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers, for the pandas UDFs.

    On a cluster the package is normally installed or passed with `--py-files`; when it is not on
    the workers' path yet, it is zipped once per Spark context and added with `addPyFile`.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(here)
    on_path = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if root not in [os.path.abspath(p) for p in on_path if p]:
        import zipfile

        archive = os.path.join(tempfile.mkdtemp(prefix="gatehouse-py-"), "gatehouse.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for folder, dirs, files in os.walk(here):
                dirs[:] = [d for d in dirs if d != "__pycache__"]
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
