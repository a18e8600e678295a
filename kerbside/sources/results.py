"""Writing results: the project's CSV dialect, atomic publishing, reading back.

Results are written as headered, comma-separated text with no index column.
A field holding a comma, quote or line break is quoted with quotes doubled,
NULL is an empty field, and other values are written as they are, white
space kept.

``publish`` (and ``publish_csv``) writes into a staging folder first and renames it into place
when complete, so a reader never sees a partial result under the final name.
An earlier result under that name is not deleted: it is moved aside into a
``_replaced`` folder next to it, where it stays until someone removes it.
The row count travels with the result in a ``_ROW_COUNT`` file (Spark readers
skip names starting with ``_``), which also marks the folder as one this
library published: an existing folder without that marker is never replaced.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.extract import read_csv_table

# Writer options of the project's CSV dialect.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

ROW_COUNT_FILE = "_ROW_COUNT"
SOURCE_FILE = "_SOURCE"


def read_result_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a result written by this module: by header, every column as text."""
    return read_csv_table(spark, path)


class HadoopFiles:
    """Hadoop file system calls on the driver for publishing folders."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def fs(self, path):
        return path.getFileSystem(self._conf)

    def exists(self, name: str) -> bool:
        p = self.path(name)
        return self.fs(p).exists(p)

    def write_text(self, name: str, text: str) -> None:
        p = self.path(name)
        stream = self.fs(p).create(p, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, name: str) -> str | None:
        p = self.path(name)
        fs = self.fs(p)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            line = reader.readLine()
            return None if line is None else str(line)
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        s, d = self.path(src), self.path(dst)
        fs = self.fs(s)
        parent = d.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
        if not fs.rename(s, d):
            raise OSError(f"could not move {src} to {dst}")

    def list_folders(self, name: str) -> list[str]:
        """Names of the sub-folders of ``name`` (empty if it does not exist)."""
        p = self.path(name)
        fs = self.fs(p)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())

    def list_files(self, name: str) -> list[str]:
        """Names of the files in the folder ``name``, but for hidden ones (empty if it does not exist)."""
        p = self.path(name)
        fs = self.fs(p)
        if not fs.exists(p):
            return []
        names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()]
        return sorted(n for n in names if n[0] not in "._")

    def fingerprint(self, names: list[str]) -> str:
        """A digest of the names, sizes and times of all files at or below ``names``."""
        found = []
        for name in names:
            p = self.path(name)
            listed = self.fs(p).listFiles(p, True)
            while listed.hasNext():
                status = listed.next()
                found.append((str(status.getPath()), status.getLen(), status.getModificationTime()))
        return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()

    def delete(self, name: str) -> None:
        p = self.path(name)
        self.fs(p).delete(p, True)


def published_row_count(spark: SparkSession, path: str) -> int | None:
    """Row count of a completely published result, or None if there is none."""
    text = HadoopFiles(spark).read_text(f"{path.rstrip('/')}/{ROW_COUNT_FILE}")
    return None if text is None else int(text.strip())


def published_source(spark: SparkSession, path: str) -> str | None:
    """What a published result was computed from, as its writer named it."""
    return HadoopFiles(spark).read_text(f"{path.rstrip('/')}/{SOURCE_FILE}")


def publish(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
            single_file: bool = False, partition_by: tuple[str, ...] = (),
            source: str | None = None) -> int:
    """Write ``df`` and move it into ``path`` only when complete.

    Returns the number of rows written, observed during the write itself so
    the result is computed once.  An earlier result published at ``path`` is
    replaced: it moves to ``_replaced/<name>-<id>`` beside it and is kept.
    A folder there that this library did not publish is left alone and an
    error is raised.  ``source`` names the input and is kept with the result.
    """
    spark = df.sparkSession
    files = HadoopFiles(spark)
    final = path.rstrip("/")
    parent, _, name = final.rpartition("/")
    staging = f"{parent}/_staging/{name}-{uuid.uuid4().hex}"
    if files.exists(final) and not files.exists(f"{final}/{ROW_COUNT_FILE}"):
        raise FileExistsError(f"{final} exists and is not a published result")
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    try:
        if single_file:
            counted = counted.coalesce(1)
        writer = counted.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).save(staging)
        rows = int(observation.get["rows"])
        if source is not None:
            files.write_text(f"{staging}/{SOURCE_FILE}", f"{source}\n")
        files.write_text(f"{staging}/{ROW_COUNT_FILE}", f"{rows}\n")
        if files.exists(final):
            files.rename(final, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
        files.rename(staging, final)
    finally:
        if files.exists(staging):
            files.delete(staging)
    return rows


def csv_options(df: DataFrame) -> dict:
    """Writer options of the CSV dialect for ``df``.

    In a one-column result an empty field would be a blank line, which
    readers skip; there an empty value is written as a quoted empty field
    instead, which still reads back as NULL.
    """
    if len(df.columns) == 1:
        return {**CSV_WRITE_OPTIONS, "nullValue": '""', "emptyValue": '""'}
    return CSV_WRITE_OPTIONS


def publish_csv(df: DataFrame, path: str, single_file: bool = False,
                source: str | None = None) -> int:
    """``publish`` in the project's CSV dialect; returns the rows written."""
    return publish(df, path, "csv", csv_options(df), single_file=single_file, source=source)
