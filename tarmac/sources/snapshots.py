"""Versioned table folders: each commit writes a new version, nothing is overwritten.

A table root holds folders ``v=<number>-<attempt>``; a version counts once
its ``_COMMITTED`` marker exists, written after all of its data.  Readers
take the highest committed number, so a crashed write is simply ignored
and a repeated one leaves equal content.  Paths go through the Hadoop file
system of the session, so the same code works on local disks, HDFS or
object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """Committed versions as ``(number, path)``, oldest first."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("v=") or not status.isDirectory():
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            out.append((int(name[2:].split("-")[0]), status.getPath().toString()))
    return sorted(out)


def latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The highest committed version, or None for an empty table."""
    versions = committed(spark, root)
    return versions[-1] if versions else None


def write_version(spark: SparkSession, root: str, number: int,
                  parts: Mapping[str, DataFrame], partition_by: Mapping[str, list[str]] | None = None
                  ) -> str:
    """Write each named DataFrame of ``parts`` under a new attempt of version ``number``, then commit."""
    base = f"{root.rstrip('/')}/v={number:010d}-{uuid.uuid4().hex[:12]}"
    for name, df in parts.items():
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(f"{base}/{name}")
    fs, p, jvm = _fs(spark, base)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, MARKER), False).close()
    return base


def read_part(spark: SparkSession, version_path: str, name: str) -> DataFrame:
    """Read one named part of a committed version."""
    return spark.read.parquet(f"{version_path}/{name}")
