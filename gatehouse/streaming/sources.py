"""Tables read as streams.

A table arrives as Parquet files landing in a folder. The stream reads each file once, in the
order files appear, with the table's declared schema; `max_files_per_trigger` bounds how much one
micro-batch takes, which also bounds the rows any one key can bring into one stateful task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse import schema as S
from gatehouse.sources.tables import table_path

def _status(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _status(spark, location)
    return bool(fs.exists(path))


def is_directory(spark: SparkSession, location: str) -> bool:
    fs, path = _status(spark, location)
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table `name` of the folder `path` as a stream.

    `<path>/<name>.parquet` may be a folder that files land in, or a single file; a single file is
    read by watching its folder for that file name.
    """
    location = table_path(path, name)
    reader = spark.readStream.schema(S.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(path)


def folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file landing in `folder`, read with the declared schema of table `name`."""
    reader = spark.readStream.schema(S.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
