"""Wallet payments: status labels, USD valuation, streams, ownership and wallet checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import codes
from ledgerloom.functions.columns import slot_10m
from ledgerloom.operators.current import current_payments, current_users, distinct_ledger, newest_rows
from ledgerloom.operators.fx import with_rate_at


def status_label(type_col: str = "type", status_col: str = "status"):
    t, s = F.col(type_col), F.col(status_col)
    expr = None
    for typ, labels in (("deposit", codes.DEPOSIT_STATUS), ("withdraw", codes.WITHDRAW_STATUS)):
        for code, label in labels.items():
            cond = (t == typ) & (s == code)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def value_payments(payments: DataFrame, grid: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Current payments with a status label, valued in USD at decision (withdraw) or update (deposit) time.

    With no such time the as-of time is used; ex_amount = amount / rate,
    unrounded, or the amount itself with no rate.  All payment columns are
    kept, plus `rate`, `status_label`, `ex_amount` and `ts_start` (the slot of
    updated_at).
    """
    cur = current_payments(payments)
    when_valued = F.coalesce(
        F.when(F.col("type") == "withdraw", F.col("decided_at")).otherwise(F.col("updated_at")),
        F.lit(as_of).cast("timestamp_ntz"))
    valued = with_rate_at(cur.withColumn("_vt", when_valued), grid, "currency", "_vt").drop("_vt")
    return valued.select(
        "*",
        status_label().alias("status_label"),
        F.coalesce(F.try_divide(F.col("amount"), F.col("rate")), F.col("amount")).alias("ex_amount"),
        slot_10m("updated_at").alias("ts_start"),
    )


def payment_streams(valued: DataFrame) -> DataFrame:
    """Processed deposits, withdrawals in every status and valued fees of processed withdrawals."""
    keep = ["id", "app_id", "status", "status_label", "currency", "ident_value", "created_at", "updated_at"]
    deposits = valued.filter((F.col("type") == "deposit") & (F.col("status") == 3)).select(
        F.lit("deposit").alias("stream"), *keep,
        F.col("amount").alias("native"), F.col("ex_amount").alias("usd_value"))
    withdrawals = valued.filter(F.col("type") == "withdraw").select(
        F.lit("withdraw").alias("stream"), *keep,
        F.col("amount").alias("native"), F.col("ex_amount").alias("usd_value"))
    fees = valued.filter((F.col("type") == "withdraw") & (F.col("status") == 3)
                         & (F.col("withdraw_fee") > 0)).select(
        F.lit("withdraw_fee").alias("stream"), *keep,
        F.col("withdraw_fee").alias("native"),
        F.coalesce(F.try_divide(F.col("withdraw_fee"), F.col("rate")), F.col("withdraw_fee")).alias("usd_value"))
    return deposits.unionByName(withdrawals).unionByName(fees)


def resolve_payment_owner(payments: DataFrame, idents: DataFrame, players: DataFrame,
                          apps: DataFrame, ledger: DataFrame) -> DataFrame:
    """Owner of each current payment: the wallet's user in the payment's app, with ledger evidence on ties.

    No candidate gives owner 'NA' (resolved); several candidates keep those
    with a ledger row of the same app and reason = payment type, then the
    greatest user id; none left gives a NULL owner, resolved false.
    """
    cur = current_payments(payments).select("id", "app_id", "type", "ident_value", "created_at", "updated_at",
                                            "status")
    wallet_users = idents.select("ident_value", "user_id").distinct()
    company = current_users(players).select("user_id", "company_id")
    app_company = apps.select("app_id", "company_id").distinct()
    cand = (cur.select("id", "app_id", "type", "ident_value")
            .join(wallet_users, "ident_value")
            .join(company, "user_id")
            .join(app_company, ["app_id", "company_id"], "left_semi")
            .select("id", "app_id", "type", "user_id").distinct())
    evidence = (distinct_ledger(ledger).filter(F.col("reason").isin("deposit", "withdraw"))
                .select("user_id", "app_id", F.col("reason").alias("type")).distinct()
                .withColumn("_ev", F.lit(True)))
    cand = cand.join(evidence, ["user_id", "app_id", "type"], "left")
    per_payment = cand.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("user_id").alias("_only"),
        F.max(F.when(F.col("_ev"), F.col("user_id"))).alias("_ev_max"),
    )
    out = cur.join(per_payment, "id", "left")
    owner = (F.when(F.col("_n").isNull(), F.lit("NA"))
             .when(F.col("_n") == 1, F.col("_only"))
             .otherwise(F.col("_ev_max")))
    return out.select("id", "app_id", "type", "ident_value", owner.alias("owner_user_id"),
                      owner.isNotNull().alias("resolved"), "created_at", "updated_at", "status")


def match_nearest_payment(ledger: DataFrame, idents: DataFrame, payments: DataFrame,
                          tolerance_seconds: int = 600) -> DataFrame:
    """Pair each deposit/withdraw ledger row with the nearest same-type payment of the user's wallets.

    Ledger rows and payments of a wallet are put in one order of time, in
    which each ledger row sees the last payment before it and the first one
    after it.  The order is cut into `tolerance`-wide buckets that also hold
    the payments of their neighbours, so a busy wallet is spread over many
    tasks and no row meets more than two payments.
    """
    us = tolerance_seconds * 1_000_000
    rows = (distinct_ledger(ledger).filter(F.col("reason").isin("deposit", "withdraw"))
            .select(F.col("id").alias("ledger_id"), "user_id", "reason", F.col("created_at").alias("l_at")))
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")

    def bucket(c):
        return F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col(c)) / us)

    pays = (current_payments(payments)
            .select("ident_value", F.col("type").alias("reason"), F.col("created_at").alias("at"),
                    F.struct(F.col("created_at").alias("p_at"), F.col("id").alias("payment_id")).alias("payment"))
            .withColumn("_b", F.explode(F.array(bucket("at") - 1, bucket("at"), bucket("at") + 1))))
    wallets = idents.select("user_id", "ident_value").distinct()
    probes = rows.join(wallets, "user_id").select(
        "ident_value", "reason", F.col("l_at").alias("at"), bucket("l_at").alias("_b"), "ledger_id")
    # Payments come before ledger rows of the same time, the smallest id last, as the last one seen counts.
    order = [F.col("payment").isNull(), F.col("payment.payment_id").desc()]
    seen = Window.partitionBy("ident_value", "reason", "_b")
    before, after = seen.orderBy("at", *order), seen.orderBy(F.desc("at"), *order)
    both = probes.unionByName(pays, allowMissingColumns=True).select(
        "ledger_id", "at", F.array(*[
            F.last("payment", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
            for w in (before, after)]).alias("near")).filter("ledger_id IS NOT NULL")
    diff = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("payment.p_at"))
    best = (both.select("ledger_id", "at", F.explode("near").alias("payment")).filter(F.abs(diff) <= us)
            .groupBy("ledger_id").agg(F.min(F.struct(F.abs(diff).alias("ad"), "payment.p_at", "payment.payment_id"))
                                      .alias("_best")))
    return rows.join(best, "ledger_id", "left").select(
        "ledger_id", "user_id", "reason",
        F.col("_best.payment_id").alias("payment_id"),
        F.timestamp_diff("SECOND", F.col("l_at"), F.col("_best.p_at")).alias("gap_seconds"),
    )


def unregistered_payment_wallets(payments: DataFrame, idents: DataFrame) -> DataFrame:
    """Payer wallets of any payment version that have no identity row."""
    return (payments.select("ident_value").filter(F.col("ident_value").isNotNull()).distinct()
            .join(idents.select("ident_value").distinct(), "ident_value", "left_anti")
            .withColumn("finding", F.lit("payment wallet missing from identities")))


def recover_identities(payments: DataFrame, idents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Owners of unregistered wallets inferred from withdrawal ledger rows that mirror a payment exactly."""
    unknown = payments.join(idents.select("ident_value").distinct(), "ident_value", "left_anti")
    pays = unknown.select("ident_value", "created_at", "amount").distinct()
    rows = (distinct_ledger(ledger).filter(F.col("reason").contains("with"))
            .select("user_id", "created_at", "change"))
    found = (pays.join(rows, "created_at").filter(F.col("amount") + F.col("change") == 0)
             .select("ident_value", "user_id").distinct())
    w = Window.partitionBy("ident_value").orderBy("user_id")
    return found.select(
        "ident_value", "user_id",
        F.concat(F.lit("recovered owner "), F.row_number().over(w).cast("string")).alias("friendly_name"),
        F.lit(dt.datetime(1900, 1, 1)).cast("timestamp_ntz").alias("created_at"),
    )


def wallet_audit(payments: DataFrame, idents: DataFrame, registry: DataFrame, since: dt.datetime) -> DataFrame:
    """Three wallet findings in one tagged table.

    `registry` is the payment service's wallet registry, in which a wallet's newest row counts.
    Findings: payment wallets without identities; web3auth identities
    created since `since` that the registry lacks; registry wallets never
    initialised (init = 0).
    """
    registry = newest_rows(registry, ["ident_type", "ident_value"])
    missing_ident = unregistered_payment_wallets(payments, idents).select(
        "ident_value", F.lit(None).cast("string").alias("ident_type"), "finding")
    recent = (idents.filter(F.col("ident_type").startswith("web3auth") & (F.col("created_at") >= F.lit(since)))
              .select("ident_value", "ident_type").distinct()
              .join(registry.select("ident_value").distinct(), "ident_value", "left_anti")
              .withColumn("finding", F.lit("web3auth identity missing from wallet registry")))
    uninit = (registry.filter(F.col("init") == 0).select("ident_value", "ident_type").distinct()
              .withColumn("finding", F.lit("wallet not initialised")))
    return missing_ident.unionByName(recent).unionByName(uninit)


def reconcile_payments(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Deposits and withdrawals that the ledger and the payment service book differently often.

    Both sides are counted by type, currency, time and amount.  A withdrawal's
    ledger change is the negative amount, so a row with the wrong sign matches
    no payment and is listed with a negative amount.
    """
    current = current_payments(payments).filter(
        ((F.col("type") == "deposit") & (F.col("status") == 3))
        | ((F.col("type") == "withdraw") & F.col("status").isin(1, 3)))
    booked = distinct_ledger(ledger).filter(F.col("reason").isin("deposit", "withdraw"))
    amount = F.when(F.col("reason") == "deposit", F.col("change")).otherwise(-F.col("change"))
    sides = current.select("type", "currency", "created_at", "amount", F.lit(1).alias("paid"), F.lit(0).alias("booked")
                           ).unionByName(booked.select(F.col("reason").alias("type"), "currency", "created_at",
                                                       amount.alias("amount"), F.lit(0).alias("paid"),
                                                       F.lit(1).alias("booked")))
    return (sides.groupBy("type", "currency", "created_at", "amount")
            .agg(F.sum("paid").alias("payment_rows"), F.sum("booked").alias("ledger_rows"))
            .filter("payment_rows != ledger_rows"))
