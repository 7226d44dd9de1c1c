"""Money ledger: valuation, running balances, overdraft repair, FIFO credit use and reports.

An account is (user_id, app_id, base currency); a NULL app id is its own
account.  Rows are ordered by (created_at, id).  Running sums use the
bucketed form in `windows.running_sum`, so a single very active account is
spread over many tasks instead of one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import codes
from ledgerloom.functions.columns import (
    currency_match, is_bonus, is_soft, reason_category, reason_txn_type, signed_change,
)
from ledgerloom.operators.current import current_users, distinct_ledger
from ledgerloom.operators.fx import with_rate_at
from ledgerloom.operators.windows import null_safe_join, running_sum

ACCOUNT = ["user_id", "app_id", "currency_match"]


def _day_bucket(col: str = "created_at"):
    return F.to_date(col)


def value_ledger(ledger: DataFrame, grid: DataFrame) -> DataFrame:
    """Base currency, reason category and type, and the USD value at the slot of created_at.

    `grid` is the filled USD rate grid (`fx.usd_rate_grid`).
    ex_value = round(change / rate, 2), or round(change, 2) with no rate.
    """
    rows = distinct_ledger(ledger)
    valued = with_rate_at(rows, grid, "currency", "created_at")
    return valued.select(
        "id", "user_id", "app_id", "currency",
        currency_match("currency").alias("currency_match"),
        "reason",
        reason_category("reason").alias("reason_category"),
        reason_txn_type("reason").alias("reason_txn_type"),
        "change",
        F.round(F.coalesce(F.try_divide(F.col("change"), F.col("rate")), F.col("change")), 2).alias("ex_value"),
        "created_at",
    )


def non_payment_ledger(valued: DataFrame) -> DataFrame:
    """Valued rows other than deposits and withdrawals (known categories only), in the payment shape."""
    return valued.filter(
        F.col("reason_category").isNotNull() & ~F.col("reason_category").isin("deposit", "withdraw")
    ).select(
        *valued.columns,
        F.lit(None).cast(T.LongType()).alias("payment_id"),
        F.lit(None).cast(T.StringType()).alias("payment_status"),
        F.lit(None).cast(T.DoubleType()).alias("payment_ex_amount"),
    ).select(
        "id", "user_id", "app_id", "currency", "currency_match", "reason", "reason_category",
        "reason_txn_type", "change", "ex_value", "created_at", "payment_id", "payment_status",
        "payment_ex_amount",
    )


def signed_rows(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """Distinct ledger rows with their account and signed change; `distinct` tells that each id comes once already."""
    return (ledger if distinct else distinct_ledger(ledger)).select(
        "id", "user_id", "app_id", currency_match("currency").alias("currency_match"),
        "created_at", "reason",
        signed_change("reason", "change").alias("signed_change"),
    )


def running_balance(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """Balance per account after each row, in (created_at, id) order; `distinct` as in `signed_rows`."""
    rows = signed_rows(ledger, distinct)
    out = running_sum(rows, ACCOUNT, ["created_at", "id"], "signed_change", "balance", _day_bucket())
    return out.select("id", "user_id", "app_id", "currency_match", "created_at", "reason",
                      "signed_change", "balance")


def impute_overdrafts(balances: DataFrame) -> DataFrame:
    """Insert an imputed top-up before each row whose running balance is negative, then re-accumulate.

    The imputed change is -greatest(balance, signed_change); one pass only,
    so this is not a floor at zero.  Imputed rows sort before their real row.
    """
    real = balances.select("id", F.lit(1).alias("is_real"), *ACCOUNT, "created_at", "reason", "signed_change")
    imputed = balances.filter(F.col("balance") < 0).select(
        "id", F.lit(0).alias("is_real"), *ACCOUNT, "created_at", F.lit("imputed").alias("reason"),
        (-F.greatest(F.col("balance"), F.col("signed_change"))).alias("signed_change"),
    )
    rows = real.unionByName(imputed)
    out = running_sum(rows, ACCOUNT, ["created_at", "id", "is_real"], "signed_change",
                      "repaired_balance", _day_bucket())
    return out.select("id", "is_real", *ACCOUNT, "created_at", "reason", "signed_change", "repaired_balance")


def latest_account_balances(balances: DataFrame, repaired: DataFrame) -> DataFrame:
    """Per account, the newest real row by (created_at, id) with its raw and repaired balance."""
    def newest(rows: DataFrame, value: str) -> DataFrame:
        last = F.max(F.struct("created_at", "id", value)).alias("_last")
        return rows.filter("id IS NOT NULL").groupBy(*ACCOUNT).agg(last).select(*ACCOUNT, "_last.*")

    # Both sides hold the same rows, so their newest ones are the same, and only these are joined.
    real = newest(repaired.filter(F.col("is_real") == 1), "repaired_balance").select("id", "repaired_balance")
    return newest(balances, "balance").join(real, "id").select(
        *ACCOUNT, F.col("id").alias("last_id"), F.col("created_at").alias("last_created_at"),
        "balance", "repaired_balance")


def carry_forward_balances(previous: DataFrame | None, batch_balances: DataFrame) -> DataFrame:
    """Add each account's last stored balance to a new batch's running balances and return the whole table.

    `previous` is an earlier result of this function; `batch_balances` is
    `running_balance` over the new rows only, which come after all stored rows
    of their account.  `is_latest` marks the newest row of each account
    (ordered by created_at, then id) and moves with each batch.
    """
    b = batch_balances
    if previous is not None:
        opening = (previous.filter(F.col("is_latest"))
                   .select(*ACCOUNT, F.col("balance").alias("_opening")))
        b = null_safe_join(b, opening, ACCOUNT, "left").withColumn(
            "balance", F.col("balance") + F.coalesce(F.col("_opening"), F.lit(0.0))).drop("_opening")
    newest = b.groupBy(*ACCOUNT).agg(F.max(F.struct("created_at", "id")).alias("_newest"))
    b = null_safe_join(b, newest, ACCOUNT, "left")
    b = b.withColumn("is_latest", F.struct("created_at", "id") == F.col("_newest")).drop("_newest")
    if previous is None:
        return b
    renewed = newest.select(*ACCOUNT, F.lit(True).alias("_renewed"))
    old = null_safe_join(previous, renewed, ACCOUNT, "left")
    old = old.withColumn("is_latest", F.col("is_latest") & F.col("_renewed").isNull()).drop("_renewed")
    return old.unionByName(b)


def consume_credits_fifo(ledger: DataFrame) -> DataFrame:
    """Spend each account's debits against its credits first-in first-out (credits in id order).

    remaining_credit = least(credit, greatest(cumulative_credit - total_debit, 0)).
    """
    acct = ["user_id", "app_id", "currency"]
    rows = distinct_ledger(ledger).select(
        "id", *acct, "change",
        F.col("reason").isin(*codes.CREDIT_REASONS).alias("_credit"),
        F.col("reason").isin(*codes.DEBIT_REASONS).alias("_debit"),
    )
    debits = (rows.filter("_debit").groupBy(*acct).agg(F.sum(F.abs("change")).alias("_total_debit")))
    credits = running_sum(rows.filter("_credit"), acct, ["id"], F.abs(F.col("change")),
                          "_cum_credit", F.shiftright(F.col("id"), 16))
    credits = null_safe_join(credits, debits, acct, "left")
    remaining = F.least(F.abs(F.col("change")),
                        F.greatest(F.col("_cum_credit") - F.coalesce(F.col("_total_debit"), F.lit(0.0)),
                                   F.lit(0.0)))
    credit_out = credits.select("id", *acct, "change", remaining.alias("remaining_credit"))
    other = rows.filter(~F.col("_credit")).select("id", *acct, "change",
                                                   F.lit(None).cast("double").alias("remaining_credit"))
    out = credit_out.unionByName(other)
    status = (F.when(F.col("remaining_credit").isNull(), F.lit("No"))
              .when(F.col("remaining_credit") == 0, F.lit("Full"))
              .otherwise(F.lit("Partial")))
    return out.withColumn("consumption_status", status)


def unknown_reasons(ledger: DataFrame, apps: DataFrame) -> DataFrame:
    """Reasons of in-scope apps that the reason lookup does not know, with row count and first time."""
    scoped = ledger.join(apps.select("app_id").distinct(), "app_id", "left_semi")
    return (scoped.filter(~F.col("reason").isin(*codes.KNOWN_REASONS))
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("created_at").alias("first_seen_at")))


def rate_coverage(ledger: DataFrame, quotes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """First ledger time against first quote time per non-soft base currency."""
    first_ledger = (ledger.select(currency_match("currency").alias("currency_match"), "created_at")
                    .filter(~is_soft("currency_match"))
                    .groupBy("currency_match").agg(F.min("created_at").alias("first_ledger_at")))
    first_rate = quotes.groupBy(F.col("target").alias("currency_match")).agg(
        F.min("ts_start").alias("first_rate_at"))
    out = first_ledger.join(first_rate, "currency_match", "left")
    return out.select(
        "currency_match", "first_ledger_at", "first_rate_at",
        (F.col("first_ledger_at") > F.coalesce(F.col("first_rate_at"), F.lit(as_of).cast("timestamp_ntz")))
        .alias("is_covered"),
    )


def payment_milestones(ledger: DataFrame) -> DataFrame:
    """First and last deposit and withdrawal per user, shown on the (user, app) row where it happened."""
    rows = distinct_ledger(ledger).filter(F.col("reason").isin("deposit", "withdraw"))
    key = F.struct("created_at", "id", "app_id")

    def pick(fn, reason):
        return fn(F.when(F.col("reason") == reason, key))

    per_user = rows.groupBy("user_id").agg(
        pick(F.min, "deposit").alias("_fd"), pick(F.max, "deposit").alias("_ld"),
        pick(F.min, "withdraw").alias("_fw"), pick(F.max, "withdraw").alias("_lw"),
    )
    pairs = rows.select("user_id", "app_id").distinct()
    j = pairs.join(per_user, "user_id")

    def on_this_app(c):
        return F.when(F.col(f"{c}.app_id").eqNullSafe(F.col("app_id")), F.col(f"{c}.created_at"))

    return j.select(
        "user_id", "app_id",
        on_this_app("_fd").alias("first_deposit_at"), on_this_app("_ld").alias("last_deposit_at"),
        on_this_app("_fw").alias("first_withdraw_at"), on_this_app("_lw").alias("last_withdraw_at"),
    )


def dormant_bonus_balances(ledger: DataFrame, players: DataFrame, idents: DataFrame,
                           payments: DataFrame, as_of: dt.datetime, idle_hours: int = 169) -> DataFrame:
    """Positive bonus balances of users who never paid and last logged in over `idle_hours` ago."""
    balances = (distinct_ledger(ledger).filter(is_bonus("currency"))
                .groupBy("user_id", "app_id", "currency").agg(F.sum("change").alias("balance"))
                .filter(F.col("balance") > 0))
    cutoff = as_of - dt.timedelta(hours=idle_hours)
    idle = (current_users(players)
            .filter(F.col("last_login").isNotNull() & (F.col("last_login") < F.lit(cutoff).cast("timestamp_ntz")))
            .select("user_id", "last_login"))
    payers = (idents.select("user_id", "ident_value")
              .join(payments.select("ident_value").distinct(), "ident_value", "left_semi")
              .select("user_id").distinct())
    return (balances.join(idle, "user_id").join(payers, "user_id", "left_anti")
            .select("user_id", "app_id", "currency", "balance", "last_login"))
