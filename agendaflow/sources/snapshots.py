"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder; a cluster must name
    a folder, since executors cannot see each other's disks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="intermediate-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def written(df: DataFrame, path: str | None = None, split_by: str | None = None) -> DataFrame:
    """``df`` written as Parquet to the new folder ``path``, by default one in the shared folder, and read back.

    Later steps then read the rows instead of computing them again, also
    when an executor is lost. With ``split_by``, the last column, each of its
    values gets a folder of its own.
    """
    spark = df.sparkSession
    path = path or f"{shared_folder(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(path)
