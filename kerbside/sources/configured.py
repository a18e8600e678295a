"""Loading the extract as a configuration file describes it."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from kerbside.sources.extract import EXTRACT_TABLES, Extract, table_path
from kerbside.sources.results import HadoopFiles


class ConfigurationError(ValueError):
    """A configuration doesn't say where a table lies, or nothing lies there."""

    def __init__(self, table: str, problem: str):
        super().__init__(f"table {table}: {problem}")
        self.table = table


def configured_extract(spark: SparkSession, path: str, **csv_options) -> Extract:
    """The extract whose folder and CSV file names stand in a JSON file.

    The file, in any store that Spark reads, holds ``{"folder": ..., "files": {table: name, ...}}``.
    Every extract table needs a name and a file under it; otherwise the error names the table.
    """
    settings = json.loads(spark.read.text(path, wholetext=True).head().value)
    folder, files = settings.get("folder"), settings.get("files") or {}
    if not folder:
        raise ConfigurationError(EXTRACT_TABLES[0], f"{path} names no folder")
    present = HadoopFiles(spark)
    for table in EXTRACT_TABLES:
        if not files.get(table):
            raise ConfigurationError(table, f"{path} names no file for it")
        if not present.exists(table_path(folder, table, "csv", files)):
            raise ConfigurationError(table, f"there is no file {files[table]} in {folder}")
    return Extract(spark, folder, "csv", files, **csv_options)
