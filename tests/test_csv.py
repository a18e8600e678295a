"""CSV reading and writing edge cases.

The file contents below are made up for the test.
"""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import tempfile

import kerbside
from kerbside.sources.extract import REQUIRED_COLUMNS, read_csv_table
from kerbside.sources.results import publish_csv


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="kerbside-csv-")
    with open(f"{folder}/t.csv", "w") as fh:
        fh.write(text)
    return f"{folder}/t.csv"


def test_labels_empties_quotes_and_ragged_rows(spark):
    path = _write('B,A,EXTRA\n007,NA,z\n,"",q\n"x, y",v\nshort\nl1,l2,l3,l4\n')
    df = read_csv_table(spark, path)
    assert df.columns == ["B", "A", "EXTRA"]
    assert [tuple(r) for r in df.collect()] == [
        ("007", "NA", "z"), (None, None, "q"), ("x, y", "v", None), ("short", None, None),
        ("l1", "l2", "l3")]


def test_doubled_quotes_need_the_quote_escape(spark):
    path = _write('A,B\n"say ""hi"", ok",1\n')
    assert read_csv_table(spark, path, escape='"').collect()[0]["A"] == 'say "hi", ok'


def test_written_text(spark):
    folder = tempfile.mkdtemp(prefix="kerbside-csv-")
    df = spark.createDataFrame([(" p ", 'q"r', None, 5.0)], "a string, b string, c string, d double")
    publish_csv(df, f"{folder}/out", single_file=True)
    text = open(glob.glob(f"{folder}/out/part-*.csv")[0]).read()
    assert text == 'a,b,c,d\n p ,"q""r",,5.0\n'
    publish_csv(df.limit(0), f"{folder}/empty", single_file=True)
    assert [open(f).read() for f in glob.glob(f"{folder}/empty/part-*.csv")] == ["a,b,c,d\n"]


def test_report_script_reads_named_files_from_any_folder():
    """The script runs by its path, over files with names, quotes and line breaks of their own."""
    folder = tempfile.mkdtemp(prefix="kerbside-csv-")
    files = []
    for table, columns in REQUIRED_COLUMNS.items():
        columns = columns or ("CRASH_ID",)
        row = ["1"] * len(columns)
        if table == "crash_units":
            row[columns.index("VEH_BODY_STYL_ID")] = "MOTORCYCLE"
            row[columns.index("VEH_MAKE_ID")] = '"said ""stop"",\nthen left"'
        with open(f"{folder}/{table}_use.csv", "w") as fh:
            fh.write(",".join(columns) + "\n" + ",".join(row) + "\n")
        files += ["--file", f"{table}={table}_use.csv"]
    script = os.path.join(os.path.dirname(kerbside.__file__), "report.py")
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, script, "--data", folder, "--out", f"{folder}/out", "--format", "csv", *files],
                          cwd=folder, env=environment, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "sol2\t1" in done.stdout
    written = "".join(open(f).read() for f in glob.glob(f"{folder}/out/sol2/part-*.csv"))
    assert '"said ""stop"",\nthen left"' in written
