"""Reading the crash extract tables and the report feed.

The extract arrives as six headered tables in which every value is text.
They are read by column name, never by position, so extra or reordered
columns pass through; the columns the analyses rely on are checked up front
so that a broken delivery fails with the table and column named.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Table names of the raw extract, in load order.
EXTRACT_TABLES = (
    "crash_persons",
    "crash_units",
    "unit_charges",
    "crash_damages",
    "license_endorsements",
    "license_restrictions",
)

REPORTS_TABLE = "crash_reports"
# Tables of other registers, which lie beside the extract.
REGISTER_TABLES = ("crash_conditions", "driver_keys")

# Columns each extract table must carry for the analyses to run.
REQUIRED_COLUMNS = {
    "crash_persons": (
        "CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_GNDR_ID", "DEATH_CNT",
        "PRSN_AIRBAG_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_CLS_ID",
        "DRVR_LIC_STATE_ID", "PRSN_ETHNICITY_ID", "PRSN_ALC_RSLT_ID", "DRVR_ZIP",
    ),
    "crash_units": (
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_COLOR_ID",
        "VEH_HNR_FL", "TOT_INJRY_CNT", "DEATH_CNT", "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID",
    ),
    "unit_charges": ("CRASH_ID", "UNIT_NBR", "CHARGE"),
    "crash_damages": ("CRASH_ID",),
    "license_endorsements": (),
    "license_restrictions": (),
}


class MissingColumnError(ValueError):
    """A required column is absent from an extract table."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table {table} lacks required column {column}")
        self.table = table
        self.column = column


def check_columns(df: DataFrame, table: str,
                  required: tuple[str, ...] | None = None) -> DataFrame:
    """Fail naming the table and column when a required column is missing."""
    needed = REQUIRED_COLUMNS.get(table, ()) if required is None else required
    present = set(df.columns)
    for column in needed:
        if column not in present:
            raise MissingColumnError(table, column)
    return df


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text; string columns are left exactly as they are."""
    return df.select([
        F.col(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields
    ])


def read_csv_table(spark: SparkSession, path: str, escape: str = '"',
                   multiline: bool = True, quote: str = '"') -> DataFrame:
    """A headered comma-separated file, bound by header name, all text.

    An empty field is NULL; labels such as ``NA`` stay ordinary strings.
    Quotes inside quoted fields are doubled, unless ``escape`` names another
    character.  Quoted fields may hold line breaks, which means that each file
    is read by one task; a large table is best delivered as a folder of files.
    Pass ``multiline=False`` to split files that are known to hold none.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", quote)
        .option("escape", escape)
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def table_path(data_dir: str, table: str, fmt: str = "parquet",
               files: dict[str, str] | None = None) -> str:
    """Where a table lies: ``files`` gives its name, else it is ``<table>.<fmt>``."""
    return f"{data_dir.rstrip('/')}/{(files or {}).get(table, f'{table}.{fmt}')}"


def read_extract_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet",
                       files: dict[str, str] | None = None, **csv_options) -> DataFrame:
    """One extract table from ``data_dir``, every column as text, checked."""
    path = table_path(data_dir, table, fmt, files)
    if fmt == "parquet":
        df = as_text(spark.read.parquet(path))
    elif fmt == "csv":
        df = read_csv_table(spark, path, **csv_options)
    else:
        raise ValueError(f"unknown extract format {fmt!r}")
    return check_columns(df, table)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed crash report feed: one row per delivered report version."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{REPORTS_TABLE}.parquet")


class Extract:
    """The tables of one extract delivery, read lazily and at most once.

    Each property is a lazy DataFrame; reading it only builds a scan, so
    column pruning and filter pushdown still reach the files.  ``files`` maps
    table names to file names where those differ, and ``csv_options`` go to
    ``read_csv_table``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 files: dict[str, str] | None = None, **csv_options):
        unknown = set(files or ()) - set(EXTRACT_TABLES)
        if unknown:
            raise ValueError(f"not extract tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.files = files
        self.csv_options = csv_options

    def paths(self) -> list[str]:
        """Where the six tables lie, in load order."""
        return [table_path(self.data_dir, t, self.fmt, self.files) for t in EXTRACT_TABLES]

    def table(self, name: str) -> DataFrame:
        if name == REPORTS_TABLE:
            return self.reports
        return getattr(self, name)

    def _read(self, name: str) -> DataFrame:
        return read_extract_table(self.spark, self.data_dir, name, self.fmt, self.files,
                                  **self.csv_options)

    @cached_property
    def crash_persons(self) -> DataFrame:
        return self._read("crash_persons")

    @cached_property
    def crash_units(self) -> DataFrame:
        return self._read("crash_units")

    @cached_property
    def unit_charges(self) -> DataFrame:
        return self._read("unit_charges")

    @cached_property
    def crash_damages(self) -> DataFrame:
        return self._read("crash_damages")

    @cached_property
    def license_endorsements(self) -> DataFrame:
        return self._read("license_endorsements")

    @cached_property
    def license_restrictions(self) -> DataFrame:
        return self._read("license_restrictions")

    @cached_property
    def reports(self) -> DataFrame:
        return read_reports(self.spark, self.data_dir)

    @cached_property
    def crash_conditions(self) -> DataFrame:
        """Weather, light, road surface and speed limit of crashes, all text."""
        return self.spark.read.parquet(table_path(self.data_dir, "crash_conditions"))

    @cached_property
    def driver_keys(self) -> DataFrame:
        """Which driver, by a number that is the same in all their crashes, sat in which unit."""
        return self.spark.read.parquet(table_path(self.data_dir, "driver_keys"))
