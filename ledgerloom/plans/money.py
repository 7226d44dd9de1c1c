"""Jobs over the money ledger and exchange rates; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import fx, ledger
from ledgerloom.plans.common import AS_OF, rate_grid
from ledgerloom.sources.sinks import new_job_folder
from ledgerloom.sources.tables import Tables, table_path
from ledgerloom.streaming.balances import BalanceStream


def ingest_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """One rate row per currency pair and 10-minute slot, keeping the latest scrape."""
    return fx.bucket_rates(Tables(spark, root).fx_quotes)


def fill_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dense, forward-filled 10-minute rate grid per pair up to the as-of horizon."""
    return fx.fill_rate_gaps(fx.bucket_rates(Tables(spark, root).fx_quotes), AS_OF)


def value_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.value_ledger(t.money_ledger, rate_grid(t))


def non_payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.non_payment_ledger(ledger.value_ledger(t.money_ledger, rate_grid(t)))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    return ledger.running_balance(Tables(spark, root).money_ledger).drop("reason")


def impute_overdrafts(spark: SparkSession, root: str) -> DataFrame:
    return ledger.impute_overdrafts(ledger.running_balance(Tables(spark, root).money_ledger))


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Batch definition of the streamed balance table: newest raw and repaired balance per account."""
    rb = ledger.running_balance(Tables(spark, root).money_ledger)
    return ledger.latest_account_balances(rb, ledger.impute_overdrafts(rb))


def stream_account_balances(spark: SparkSession, root: str) -> DataFrame:
    """Read the ledger of `root` as a checkpointed stream into a fresh balance table and return it."""
    folder = new_job_folder(spark, "account-balances")
    return BalanceStream(spark, f"{folder}/state").run(
        table_path(root, "money_ledger"), f"{folder}/checkpoint")


def consume_credits_fifo(spark: SparkSession, root: str) -> DataFrame:
    return ledger.consume_credits_fifo(Tables(spark, root).money_ledger)


def unknown_reasons(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.unknown_reasons(t.money_ledger, t.tenant_apps)


def rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.rate_coverage(t.money_ledger, t.fx_quotes, AS_OF)


def payment_milestones(spark: SparkSession, root: str) -> DataFrame:
    return ledger.payment_milestones(Tables(spark, root).money_ledger)


def dormant_bonus_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ledger.dormant_bonus_balances(t.money_ledger, t.players, t.player_idents, t.wallet_payments, AS_OF)


def value_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fx.value_balances(t.money_ledger, t.fx_quotes)
