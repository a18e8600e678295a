"""Words of officers' narratives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.reports import current_reports
from kerbside.plans.sqlparts import sql_current_reports
from kerbside.session import computed_once
from kerbside.sources.extract import Extract


def narrative_fatal_words(reports: DataFrame) -> DataFrame:
    """For every word, the narratives that hold it, the fatal ones among them, and their share against the usual one.

    Words are runs of letters of any script, in lower case with their accents.  A narrative counts once
    for a word.
    """
    # Runs are cut out before lower-casing, which can turn one letter into a letter and a mark.
    words = F.array_distinct(F.transform(F.regexp_extract_all("NARRATIVE", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    told = computed_once(current_reports(reports, ["NARRATIVE", "TOT_DEATH_CNT"]).where(F.col("NARRATIVE").isNotNull())
                         .select(words.alias("words"), F.coalesce(F.col("TOT_DEATH_CNT") > 0, F.lit(False)).alias("fatal")))
    total, fatal = told.agg(F.count("*"), F.count_if("fatal")).head()
    usual = F.lit(fatal / total if fatal else None).cast("double")
    return (told.select(F.explode("words").alias("word"), "fatal").groupBy("word")
            .agg(F.count("*").alias("narratives"), F.count_if("fatal").alias("fatal_narratives"))
            .withColumn("lift", F.col("fatal_narratives") / F.col("narratives") / usual))


NARRATIVE_FATAL_WORDS_SQL = rf"""
WITH n AS (SELECT list_distinct(list_transform(regexp_extract_all(NARRATIVE, '\p{{L}}+'), lambda w: lower(w))) AS words,
             coalesce(TOT_DEATH_CNT > 0, false) AS fatal FROM {sql_current_reports()} WHERE NARRATIVE IS NOT NULL),
w AS (SELECT unnest(words) AS word, fatal FROM n)
SELECT word, count(*) AS narratives, count(*) FILTER (fatal) AS fatal_narratives,
  count(*) FILTER (fatal) / count(*) / nullif((SELECT count(*) FILTER (fatal) / count(*) FROM n), 0) AS lift
FROM w GROUP BY word
"""


def narrative_fatal_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that are typical of fatal crashes."""
    return narrative_fatal_words(Extract(spark, data_dir).reports)
