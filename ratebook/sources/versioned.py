"""Parquet tables that change only by adding folders with numbered versions.

Versioned table: ``<root>/v<number>-<token>/`` folders, each a complete copy of
the table. A version counts once the file ``<root>/v<number>.commit`` names its
folder; the current table is the committed version with the highest number. A
job stopped midway leaves an uncommitted folder that readers ignore, so
re-running it ends with the same table, and no earlier version is modified. The
file can be created only once, so of two jobs that write the same version the
second fails instead of hiding what the first has done.

Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMIT = re.compile(r"^v(\d{8})\.commit$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _children(spark: SparkSession, root: str, pattern: re.Pattern) -> list[tuple[str, str]]:
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    return [(m.group(1), st.getPath().toString()) for st in fs.listStatus(base)
            if st.isDirectory() and (m := pattern.match(st.getPath().getName()))]


def committed_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(number, path) of every committed version under ``root``, oldest first."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    found = []
    for status in fs.listStatus(base) if fs.exists(base) else []:
        if match := _COMMIT.match(status.getPath().getName()):
            content = fs.open(status.getPath())
            try:
                found.append((int(match[1]), f"{root.rstrip('/')}/{content.readUTF()}"))
            finally:
                content.close()
    return sorted(found)


def read_current(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The current version of the table, or None when nothing is committed yet."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(versions[-1][1])


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the current version; 0 when nothing is committed yet."""
    return max((number for number, _ in committed_versions(spark, root)), default=0)


def commit_version(spark: SparkSession, df: DataFrame, root: str, after: int | None = None) -> str:
    """Write ``df`` as the next version of the table; returns its path.

    ``df`` may be derived from the current version: the new version goes to a
    fresh folder, so the source is never overwritten while it is read. ``after`` is then
    the number of that version, and the commit fails if another job has committed since.
    """
    number = (latest_version(spark, root) if after is None else after) + 1
    name = f"v{number:08d}-{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    fs, jvm = _fs(spark, root)
    marker = fs.create(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/v{number:08d}.commit"), False)
    marker.writeUTF(name)
    marker.close()
    return path


def read_current_of_each(spark: SparkSession, root: str, pattern: str,
                         schema: StructType | None = None) -> DataFrame | None:
    """Union of the current versions of the versioned tables in the child folders matching ``pattern``."""
    tables = [read_current(spark, path, schema) for _, path in _children(spark, root, re.compile(pattern))]
    tables = [t for t in tables if t is not None]
    if not tables:
        return None
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
