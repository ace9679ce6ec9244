"""Reporting jobs: retention, churn, customer scores and items bought together."""

from pyspark.sql import DataFrame, SparkSession

from cartcycle.operators import features, insights
from cartcycle.operators.cleaning import valid_lines
from cartcycle.plans.mart import RAW, build_mart, written_mart
from cartcycle.sources.tables import load_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_lines(load_table(spark, tables_dir, RAW))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.cohort_retention(_lines(spark, tables_dir))


def bought_with(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.bought_with(_lines(spark, tables_dir))


def customer_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.churn_risk(build_mart(spark, tables_dir), features.attach_country(_lines(spark, tables_dir)))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.rfm_scores(written_mart(spark, tables_dir))


def item_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.item_offers(_lines(spark, tables_dir))


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.match_returns(load_table(spark, tables_dir, RAW))


def status_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.status_moves(_lines(spark, tables_dir))
