"""Tables that change in one step.

A table is a folder of numbered versions. Spark's success marker, written
last, is what publishes a version: readers see the table as it was before or
as it is after, and what a stopped job leaves behind is never read. No file is
changed or deleted, so a job may read the table that it is about to change,
and readers that have begun go on undisturbed.

A version replaces the whole table (``WHOLE``), replaces the partitions it
holds (``PARTS``) or adds rows (``MORE``). Its label names the input it took
in; the label is published with the rows, so a job that is started again can
tell whether that input is in the table already.
"""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..workspace import table_exists

WHOLE, PARTS, MORE = "whole", "parts", "more"
_PREFIX = "version="


class Version(NamedTuple):
    number: int
    change: str
    label: str
    folder: str


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not system.exists(place):
        return []
    return sorted(s.getPath().getName() for s in system.listStatus(place) if s.isDirectory())


def _started(spark: SparkSession, path: str) -> list[Version]:
    found = []
    for name in _folders(spark, path):
        if name.startswith(_PREFIX):
            number, change, label = name[len(_PREFIX) :].split(".", 2)
            found.append(Version(int(number), change, label, posixpath.join(path, name)))
    return found


def versions(spark: SparkSession, path: str) -> list[Version]:
    """The published versions that make up the table, oldest first."""
    done = [v for v in _started(spark, path) if table_exists(spark, v.folder)]
    whole = [i for i, v in enumerate(done) if v.change == WHOLE]
    return done[whole[-1] :] if whole else done


def published(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None before its first version.

    Give the ``schema`` where the table may have no rows.
    """
    made_of = versions(spark, path)
    if not made_of:
        return None
    held: dict[str, set[str]] = {}
    current: dict[str, set[str]] = {}
    for version in made_of:
        held[version.folder] = {name for name in _folders(spark, version.folder) if "=" in name}
        if version.change == PARTS:
            current = {folder: names - held[version.folder] for folder, names in current.items()}
        current[version.folder] = held[version.folder]
    # A version that still counts whole is read as one folder.
    places = []
    for folder, names in current.items():
        places += [folder] if names == held[folder] else [posixpath.join(folder, name) for name in sorted(names)]
    reader = spark.read.option("basePath", path)
    if schema is None:
        return reader.parquet(*places).drop("version")
    return reader.schema(schema).parquet(*places).select(*schema.names)


def publish(df: DataFrame, path: str, partition: str | None = None, change: str = WHOLE, label: str = "", gather: bool = True) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and return the table.

    With ``gather`` the rows of a partition are brought together first. That
    isn't worth a move of all rows where there are few partitions, such as
    months, or where each lies in few tasks already.
    """
    number = max((v.number for v in _started(df.sparkSession, path)), default=0) + 1
    # Rows of a partition come together in files of a good size, split where it is large.
    rows = df.hint("rebalance", F.col(partition)) if partition and gather else df
    writer = rows.write.partitionBy(partition) if partition else rows.write
    writer.parquet(posixpath.join(path, f"{_PREFIX}{number:09d}.{change}.{label}"))
    return published(df.sparkSession, path, df.schema)
