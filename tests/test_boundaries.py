"""Session folders, and boundaries of the report-feed rules on rows built
here (made up for the test)."""

from __future__ import annotations

import datetime as dt

from kerbside.functions import labels, numbers
from kerbside.session import checkpoint_dir, output_root

UTC = dt.timezone.utc


def _report(seq, crash, version, status, crash_ts, received_ts, deaths=0, county="A"):
    return (seq, crash, version, status, crash_ts, received_ts, county, "c", "NOT INJURED",
            deaths, 0, 30.0, -97.0, None)


def test_session_folders(spark):
    assert output_root(spark) == spark.conf.get("kerbside.output.dir").rstrip("/")
    assert checkpoint_dir(spark).endswith("checkpoints") or "checkpoints" in checkpoint_dir(spark)


def test_computed_once_keeps_rows_and_cuts_lineage(spark, sf001):
    import contextlib
    import io

    from kerbside.plans import core
    from kerbside.session import computed_once
    from kerbside.sources.extract import Extract
    df = core.male_fatality_crashes(Extract(spark, sf001).crash_persons)
    stored = computed_once(df)
    assert sorted(stored.collect()) == sorted(df.collect())
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        stored.explain()
    assert "FileScan" not in buffer.getvalue()


def test_white_space_around_values(spark):
    # Made-up values with tabs and line breaks around them.
    df = spark.createDataFrame([("\tspeeding  over\nlimit\r\n", "12\n", "\t1hgcm82633a004352\n", "\tPositive\n", "\t1.5\n")],
                               "charge string, age string, vin string, test string, number string")
    row = df.select(labels.normalized_charge("charge"), numbers.is_digits("age"), labels.normalized_vin("vin"),
                    labels.test_result("test"), numbers.lenient_double("number")).first()
    assert tuple(row) == ("SPEEDING OVER LIMIT", False, "1HGCM82633A004352", "POSITIVE", 1.5)
