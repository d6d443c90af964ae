"""Decoded capture data used as input by many named queries."""

from pyspark.sql import DataFrame, SparkSession

from epitally.operators import decode
from epitally.operators.series import daily_series
from epitally.sources.capture import Capture


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_reports(Capture(spark, data_dir).reports.read())


def provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_province_reports(Capture(spark, data_dir).reports.read())


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_city_reports(Capture(spark, data_dir).reports.read())


def named_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_named_city_reports(Capture(spark, data_dir).reports.read())


def history_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.explode_history(provinces(spark, data_dir))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(history_entries(spark, data_dir))


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_movements(Capture(spark, data_dir).supplies.read())


def named_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_named_movements(Capture(spark, data_dir).supplies.read())
