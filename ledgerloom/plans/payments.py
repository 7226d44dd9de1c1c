"""Payment and withdrawal-risk jobs; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import lifecycle, marts, payments, risk
from ledgerloom.plans.common import AS_OF
from ledgerloom.plans.warehouse import Warehouse


def value_payments(spark: SparkSession, root: str) -> DataFrame:
    v = Warehouse(spark, root).valued_payments
    return v.select("id", "app_id", "type", "status", "status_label", "currency", "amount", "ex_amount",
                    "ident_value", "ts_start")


def payment_streams(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).streams.select("stream", "id", "app_id", "status", "currency", "native",
                                                 "usd_value", "ident_value")


def resolve_payment_owner(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).owners.select("id", "app_id", "type", "ident_value", "owner_user_id",
                                                "resolved")


def match_nearest_payment(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).t
    return payments.match_nearest_payment(t.money_ledger, t.player_idents, t.wallet_payments)


def unregistered_payment_wallets(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).t
    return payments.unregistered_payment_wallets(t.wallet_payments, t.player_idents)


def recover_identities(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).t
    return payments.recover_identities(t.wallet_payments, t.player_idents, t.money_ledger)


def wallet_audit(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Wallet findings against the payment service's registry; identities of the last `days` days are recent."""
    t = Warehouse(spark, root).t
    return payments.wallet_audit(t.wallet_payments, t.player_idents, t.wallet_registry, AS_OF - dt.timedelta(days=days))


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return marts.payment_summary(Warehouse(spark, root).valued_payments)


def wallet_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).t
    return marts.wallet_funnel(marts.wallet_registry(t.player_idents, t.wallet_payments))


def first_five_deposits(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.first_five_deposits(Warehouse(spark, root).owned_stream("deposit"))


def last_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.last_withdrawals(Warehouse(spark, root).owned_stream("withdraw"))


def withdrawal_queues(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).queues.select("queue", "id", "app_id", "ident_value", "amount", "ex_amount",
                                                "created_at")


def previous_withdrawers(spark: SparkSession, root: str) -> DataFrame:
    return risk.previous_withdrawers(Warehouse(spark, root).owners)


def depositor_totals(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).depositors


def shared_addresses(spark: SparkSession, root: str) -> DataFrame:
    return risk.shared_addresses(Warehouse(spark, root).t.wallet_payments)


def age_requests(spark: SparkSession, root: str) -> DataFrame:
    return risk.age_requests(Warehouse(spark, root).pending, AS_OF)


def withdrawal_decisions(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).decisions.select(
        "id", "app_id", "user_id", "ex_amount", "ratio", "decision", F.col("priority").cast("int"),
        F.col("approval_rank").cast("int"))


def apply_daily_budget(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).budgeted.select("id", "app_id", F.col("approval_rank").cast("int"),
                                                  "ex_amount", "cumulative", "status")


def withdrawal_actions(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).actions


def dormant_user_confiscation(spark: SparkSession, root: str) -> DataFrame:
    """Decisions with the three confiscate rules switched on: abnormal scores, shared payout address, shared device."""
    w = Warehouse(spark, root)
    d = risk.decide_withdrawals(w.risk_features(confiscate=True), w.thresholds, confiscate=True)
    return d.select("id", "app_id", "user_id", "ex_amount", "decision", "reason", "shared_address",
                    "abnormal_score_diff", "other_users")


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Deposits and withdrawals that only the ledger or only the payment service knows, or knows more often."""
    t = Warehouse(spark, root).t
    return payments.reconcile_payments(t.money_ledger, t.wallet_payments)
