"""Net promoter score: the percentage of promoters minus the percentage of detractors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import keep_first
from tallyhouse.sources.raw import RawTables, Source


def get_latest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest answer for each non-null id, breaking ties by highest score."""
    newest_first = [F.desc_nulls_last("created_at"), F.desc_nulls_last("score")]
    return keep_first(answers.filter(F.isnotnull("id")), ["id"], newest_first)


def category() -> Column:
    """Classify `score` as `promoter`, `passive` or `detractor`, or null if outside 0 to 10."""
    score = F.col("score")
    return (
        F.when(score.between(9, 10), "promoter")
        .when(score.between(7, 8), "passive")
        .when(score.between(0, 6), "detractor")
    )


def score_by_period(latest_answers: DataFrame, period: Column) -> DataFrame:
    """Compute NPS per `period` from `get_latest_answers` rows with a timestamp and a category."""
    promoters = F.count_if(category() == "promoter")
    detractors = F.count_if(category() == "detractor")
    return (
        latest_answers.filter(F.isnotnull("created_at") & category().isNotNull())
        .groupBy(period)
        .agg(
            F.count("*").alias("responses"),
            promoters.alias("promoters"),
            detractors.alias("detractors"),
            (100 * (promoters - detractors) / F.count("*")).alias("nps"),
        )
    )


def daily_score(answers: DataFrame) -> DataFrame:
    """Compute NPS per calendar date from the latest answer for each id."""
    return score_by_period(
        get_latest_answers(answers), F.to_date("created_at").alias("survey_date")
    )


def nps_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest answer and category for each id, for following up with detractors."""
    return get_latest_answers(RawTables(spark, source).answers).withColumn(
        "category", category()
    )
