"""Stored tables that take in new rows without being written anew.

The rows of such a table lie in folders by a hash of their key.  Merging a delivery reads
and writes only the folders that its keys fall into; the files of all others stay as they are.

New files are added before the old ones of the same folders are moved aside, into ``_replaced`` next to the
table.  So a merge that stops part way loses nothing, but may leave old and new rows
together; merging the same delivery again mends that, as long as the merge gives one
result however often a row is in its input.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from kerbside.sources.results import HadoopFiles

FOLDER = "key_hash"
_COUNT_FILE = "_FOLDERS"


class MergedTable:
    """The table at ``path`` with the columns of ``schema``, spread by ``key`` over ``folders`` folders.

    The number of folders is settled when the table is first written; later values are ignored.  A folder with
    other content at ``path`` is left alone and an error is raised.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, folders: int = 64):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema = StructType([*schema.fields, StructField(FOLDER, IntegerType())])
        self.files = HadoopFiles(spark)
        stored = self.files.read_text(f"{self.path}/{_COUNT_FILE}")
        if stored is None:
            if self.files.exists(self.path):
                raise FileExistsError(f"{self.path} exists and is not a merged table")
            self.files.write_text(f"{self.path}/{_COUNT_FILE}", f"{folders}\n")
        self.folders = folders if stored is None else int(stored)

    def _folder(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.folders)).cast("int")

    def read(self) -> DataFrame:
        """All rows, as the table is now."""
        return self._stored().drop(FOLDER)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def folders_of(self, rows: DataFrame) -> list[int]:
        """The folders that the keys of ``rows`` fall into, at most as many as the table has."""
        return sorted(r[0] for r in rows.select(self._folder().alias(FOLDER)).distinct().collect())

    def rows_in(self, folders: list[int]) -> DataFrame:
        """The stored rows of some folders; no others are read."""
        return self._stored().where(F.col(FOLDER).isin(folders)).drop(FOLDER)

    def replace(self, rows: DataFrame, folders: list[int]) -> None:
        """Make ``rows``, whose keys all fall into ``folders``, the only rows there."""
        old = [(name, file) for name in (f"{FOLDER}={n}" for n in folders)
               for file in self.files.list_files(f"{self.path}/{name}")]
        # Rebalancing gives a folder few files, and a very full one several tasks.
        (rows.withColumn(FOLDER, self._folder()).hint("rebalance", F.col(FOLDER))
         .write.mode("append").partitionBy(FOLDER).parquet(self.path))
        parent, _, name = self.path.rpartition("/")
        aside = f"{parent}/_replaced/{name}-{uuid.uuid4().hex}"
        for folder, file in old:
            self.files.rename(f"{self.path}/{folder}/{file}", f"{aside}/{folder}/{file}")

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Store ``combine`` of the stored and the new ``rows`` of every key; returns the folders rewritten."""
        folders = self.folders_of(rows)
        if folders:
            self.replace(combine(self.rows_in(folders).unionByName(rows)), folders)
        return folders
