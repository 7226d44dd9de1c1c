"""Hourly and daily marts in one shape, plus payment and wallet summaries.

Each mart is aggregated once at the hour grain (partial aggregation runs
before the shuffle) and the daily grain is rolled up from the hourly rows,
so the fact rows are scanned and shuffled once for both grains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import any_null, truncate_to

GRAINS = ("hour", "day")

# Roll-up of a measure from hourly to daily rows.
_ROLLUP = {"sum": F.sum, "count": F.sum, "max": F.max}


def hour_and_day(df: DataFrame, time_col: str, keys: list[str],
                 measures: list[tuple[str, str, Column]]) -> DataFrame:
    """Aggregate by `keys` and the hour of `time_col`, then roll hours up to days.

    `measures` are (output name, kind, input column) with kind 'sum',
    'count' or 'max'.  Returns both grains stacked with `grain` and `bucket`.
    """
    aggs = []
    for name, kind, c in measures:
        if kind == "count":
            aggs.append(F.count(F.lit(1)).alias(name))
        elif kind == "sum":
            aggs.append(F.sum(c).alias(name))
        else:
            aggs.append(F.max(c).alias(name))
    hourly = df.groupBy(*keys, truncate_to("hour", time_col).alias("bucket")).agg(*aggs)
    daily = hourly.groupBy(*keys, truncate_to("day", "bucket").alias("bucket")).agg(
        *[_ROLLUP[kind](F.col(name)).cast(T.LongType() if kind == "count" else hourly.schema[name].dataType)
          .alias(name) for name, kind, _ in measures])
    return (hourly.withColumn("grain", F.lit("hour"))
            .unionByName(daily.withColumn("grain", F.lit("day"))))


LEDGER_KEYS = ["user_id", "app_id", "currency", "reason", "reason_category", "reason_txn_type", "currency_match"]


def ledger_rollup(non_payment: DataFrame) -> DataFrame:
    """Non-payment ledger changes summed per hour and day; groups with a NULL key are dropped."""
    rows = non_payment.filter(~any_null([*LEDGER_KEYS, "created_at"]))
    out = hour_and_day(rows, "created_at", LEDGER_KEYS, [
        ("change", "sum", F.col("change")), ("ex_value", "sum", F.col("ex_value")),
        ("txn_count", "count", None)])
    return out.select("grain", "bucket", "user_id", "app_id", "currency", "currency_match", "reason",
                      "reason_category", "reason_txn_type",
                      F.lit(None).cast("string").alias("transaction_status"), "change", "ex_value", "txn_count")


PAYMENT_LABELS = {
    "deposit": ("deposit_hc", "deposit", "credit", 1.0),
    "withdraw": ("withdraw_hc", "withdraw", "debit", -1.0),
    "withdraw_fee": ("withdraw_fee", "withdraw_fee", "neutral", 1.0),
}


def payment_rollup(owned_streams: DataFrame) -> DataFrame:
    """Deposit, withdrawal (negated) and fee streams summed per hour and day in the money-movement shape.

    `owned_streams` is `payment_streams` with `user_id` = resolved owner.
    """
    s = owned_streams.filter(F.col("user_id").isNotNull())

    def label(i):
        expr = None
        for stream, vals in PAYMENT_LABELS.items():
            cond = F.col("stream") == stream
            expr = F.when(cond, F.lit(vals[i])) if expr is None else expr.when(cond, F.lit(vals[i]))
        return expr

    s = s.select(
        "user_id", "app_id", "currency", "created_at",
        label(0).alias("reason"), label(1).alias("reason_category"), label(2).alias("reason_txn_type"),
        F.col("status_label").alias("transaction_status"),
        (F.col("native") * label(3)).alias("_native"), (F.col("usd_value") * label(3)).alias("_usd"),
    )
    keys = ["user_id", "app_id", "currency", "reason", "reason_category", "reason_txn_type", "transaction_status"]
    out = hour_and_day(s, "created_at", keys, [
        ("change", "sum", F.col("_native")), ("ex_value", "sum", F.col("_usd")), ("txn_count", "count", None)])
    return out.select("grain", "bucket", *keys, "change", "ex_value", "txn_count")


def revenue_rollup(plays: DataFrame) -> DataFrame:
    """House revenue (take >= 0) and cost per hour and day in notional USD, by game status.

    `plays` carries house_usd, fake_flag and game_status (see `play_facts`).
    """
    h = F.col("house_usd")
    reason = (F.when(h.isNull(), F.lit("unknown"))
              .otherwise(F.concat(F.when(F.col("fake_flag") == "fake", F.lit("ftue_")).otherwise(F.lit("normal_")),
                                  F.when(h >= 0, F.lit("revenue")).otherwise(F.lit("cost")))))
    rows = plays.select("user_id", "app_id", "created_at", "house_usd", reason.alias("reason"),
                        F.col("game_status").alias("transaction_status"))
    keys = ["user_id", "app_id", "reason", "transaction_status"]
    out = hour_and_day(rows, "created_at", keys, [("ex_value", "sum", h), ("txn_count", "count", None)])
    return out.select("grain", "bucket", "user_id", "app_id", F.lit("NOTIONAL USD").alias("currency"), "reason",
                      F.lit("revenue").alias("reason_category"), F.lit("neutral").alias("reason_txn_type"),
                      "transaction_status", "ex_value", "txn_count")


MONEY_MOVEMENT_COLUMNS = ["source", "grain", "bucket", "user_id", "app_id", "currency", "reason",
                          "reason_category", "reason_txn_type", "transaction_status", "change", "ex_value",
                          "txn_count"]


def money_movement(ledger_part: DataFrame, payment_part: DataFrame, revenue_part: DataFrame) -> DataFrame:
    """Ledger, payment and revenue rollups stacked by column name; missing columns are NULL."""
    parts = [ledger_part.withColumn("source", F.lit("ledger")),
             payment_part.withColumn("source", F.lit("payment")),
             revenue_part.withColumn("source", F.lit("revenue"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*MONEY_MOVEMENT_COLUMNS)


PLAY_KEYS = ["user_id", "app_id", "room_id", "max_players", "payout_status", "game_type", "game_status",
             "fake_flag", "earning_status"]


def play_rollup(facts: DataFrame) -> DataFrame:
    """Play counts, playtime and USD sums per user, room and outcome, per hour and day."""
    out = hour_and_day(facts, "created_at", PLAY_KEYS, [
        ("usergames_played", "count", None),
        ("playtime", "sum", F.coalesce(F.col("playtime_seconds"), F.lit(0)).cast("long")),
        ("fee_usd", "sum", F.col("fee_usd")), ("prize_usd", "sum", F.col("prize_usd")),
        ("usd_delta", "sum", F.col("usd_delta")), ("soft_delta", "sum", F.col("soft_delta")),
        ("house_usd", "sum", F.col("house_usd")),
    ])
    return out.select("grain", "bucket", *PLAY_KEYS, "usergames_played", "playtime", "fee_usd", "prize_usd",
                      "usd_delta", "soft_delta", "house_usd")


def payment_summary(valued: DataFrame) -> DataFrame:
    """Payment count and native and USD sums per app, type, status, currency, agent and dates."""
    return valued.groupBy(
        "app_id", "type", "status_label", "currency", "agent",
        F.to_date("created_at").alias("created_date"), F.to_date("decided_at").alias("decided_date"),
    ).agg(F.countDistinct("id").alias("payments"), F.sum("amount").alias("amount"),
          F.sum("ex_amount").alias("ex_amount"))


def wallet_registry(idents: DataFrame, payments: DataFrame) -> DataFrame:
    """Web3 wallets from identities, dated by first sight, with init = 1 once a processed deposit exists."""
    wallets = (idents.filter(F.col("ident_type").startswith("web3"))
               .groupBy("ident_value", "ident_type").agg(F.min("created_at").alias("created_at")))
    funded = (payments.filter((F.col("type") == "deposit") & (F.col("status") == 3))
              .select("ident_value").distinct().withColumn("init", F.lit(1)))
    return wallets.join(funded, "ident_value", "left").withColumn("init", F.coalesce("init", F.lit(0)))


def wallet_funnel(registry: DataFrame) -> DataFrame:
    """New and funded wallets per day and identity type."""
    return registry.groupBy(F.to_date("created_at").alias("wallet_date"), "ident_type").agg(
        F.countDistinct("ident_value").alias("new_wallets"), F.sum("init").cast("long").alias("funded_wallets"))
