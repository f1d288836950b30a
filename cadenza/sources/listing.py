"""Listing of an object store: names, sizes and times of its files, without their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_objects(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """``bucket``, ``key``, ``size`` and ``last_modified`` of every file below ``root``, the folder of one bucket.

    Executors list the folders and no file is opened. Spark passes over empty
    files and names that start with a dot or an underscore.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    top = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(F.lit(bucket).alias("bucket"), F.substr("path", F.lit(len(top) + 2)).alias("key"),
                        F.col("length").alias("size"), F.col("modificationTime").alias("last_modified"))
