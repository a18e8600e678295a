"""Incremental loading of person extract files.

New person files are dropped into a landing folder.  A file stream picks up
each file once -- the stream's checkpoint records which files were read --
and Spark's file sink appends its rows to the stored person table with a
commit log, so a stop at any point followed by a restart neither loses nor
repeats a file.  Rows are stored exactly as delivered, every column as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Columns of a person extract file, in delivery order.
PERSON_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_OCCPNT_POS_ID",
    "PRSN_INJRY_SEV_ID", "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_EJCT_ID",
    "PRSN_REST_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID",
    "PRSN_BAC_TEST_RSLT", "PRSN_DRG_RSLT_ID", "PRSN_DEATH_TIME", "TOT_INJRY_CNT", "DEATH_CNT",
    "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP",
)
PERSON_SCHEMA = ", ".join(f"{c} string" for c in PERSON_COLUMNS)


def person_file_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Person rows of the files arriving under ``landing``."""
    reader = spark.readStream.schema(PERSON_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = (reader.option("header", True).option("escape", '"')
                  .option("multiLine", True))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def start_person_append(stream: DataFrame, table: str, checkpoint: str,
                        once: bool = True) -> StreamingQuery:
    """Append every row of every new file to the person table at ``table``."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def append_person_files(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every person file now in ``landing`` that was not loaded before,
    and return the stored person table."""
    query = start_person_append(
        person_file_stream(spark, landing, fmt, max_files_per_trigger), table, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(PERSON_SCHEMA).parquet(table)
