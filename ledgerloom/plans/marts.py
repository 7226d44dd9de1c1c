"""Hourly and daily mart jobs and play-based risk features; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import marts, risk
from ledgerloom.plans.common import AS_OF
from ledgerloom.plans.warehouse import Warehouse


def ledger_rollup(spark: SparkSession, root: str) -> DataFrame:
    return marts.ledger_rollup(Warehouse(spark, root).non_payment)


def payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return marts.payment_rollup(Warehouse(spark, root).owned_streams)


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return marts.revenue_rollup(Warehouse(spark, root).facts)


def money_movement(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return marts.money_movement(marts.ledger_rollup(w.non_payment), marts.payment_rollup(w.owned_streams),
                                marts.revenue_rollup(w.facts))


def play_rollup(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).play_marts


def user_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).win_rates


def win_rate_bands(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return risk.win_rate_bands(w.win_rates, w.thresholds)


def average_daily_games(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return risk.average_daily_games(w.play_marts, AS_OF, w.thresholds)


def score_gap_bands(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).score_bands


def abnormal_matches(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).abnormal
