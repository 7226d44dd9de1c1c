"""Exchange rates: 10-minute buckets, corrections, a dense forward-filled grid and valuation.

Rates are USD quotes (`base` = USD, `target` = the other code, units of
target per USD).  The grid is sized by pairs x slots, not by the fact
tables, so it stays small; joins to it are plain equi-joins on
(target, slot) that AQE turns into broadcast joins when the measured grid is
small enough and leaves as shuffle joins otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import currency_match, slot_10m, ts_ntz

RATE_COLUMNS = ("rate_open", "rate_high", "rate_low", "rate_close")
SLOT_SECONDS = 600
DEFAULT_HORIZON_MINUTES = 420


def bucket_rates(quotes: DataFrame) -> DataFrame:
    """One quote per (base, target, 10-minute slot): the latest scrape, ties to the greatest id."""
    q = quotes.withColumn("ts_start", slot_10m("ts_start"))
    w = Window.partitionBy("base", "target", "ts_start").orderBy(F.col("scraped_at").desc(), F.col("id").desc())
    return (q.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select("base", "target", "ts_start", *RATE_COLUMNS, "scraped_at", "id"))


def correct_rates(quotes: DataFrame, inversions: DataFrame, dropped_ids: DataFrame,
                  shifted_ids: DataFrame | None = None, shift_days: int = -2) -> DataFrame:
    """Fix known bad quotes before the slot pick.

    `inversions` (target, day): all four rates of that currency-day are inverted
    when rate_close < 1 (high and low are not swapped).  `dropped_ids` (id):
    quotes removed.  `shifted_ids` (id): quotes that move by `shift_days` days,
    whether or not they are also listed as dropped.  Correction tables are tiny lists of known
    incidents; adaptive execution broadcasts them once it has measured them.
    """
    q = quotes.withColumn("_day", F.to_date("ts_start"))
    inv = (inversions.select("target", F.col("day").cast("date").alias("_day")).distinct()
           .withColumn("_invert", F.lit(True)))
    q = q.join(inv, ["target", "_day"], "left")
    flip = F.coalesce(F.col("_invert"), F.lit(False)) & (F.col("rate_close") < 1)
    q = q.select(*[
        F.when(flip, 1.0 / F.col(c)).otherwise(F.col(c)).alias(c)
        if c in RATE_COLUMNS else F.col(c)
        for c in quotes.columns
    ])
    kept = q.join(dropped_ids.select("id").distinct(), "id", "left_anti")
    if shifted_ids is None:
        return kept.select(*quotes.columns)
    kept = kept.join(shifted_ids.select("id").distinct(), "id", "left_anti")
    moved = (q.join(shifted_ids.select("id").distinct(), "id", "left_semi")
             .withColumn("ts_start", ts_ntz(F.timestamp_add("DAY", F.lit(shift_days), "ts_start")))
             .withColumn("ts_end", ts_ntz(F.timestamp_add("DAY", F.lit(shift_days), "ts_end"))))
    return kept.select(*quotes.columns).unionByName(moved.select(*quotes.columns))


def fill_rate_gaps(rates: DataFrame, as_of: dt.datetime,
                   horizon_minutes: int = DEFAULT_HORIZON_MINUTES, with_index: bool = True) -> DataFrame:
    """Dense 10-minute grid per pair from its first bucketed slot to as_of + horizon, forward-filled.

    `rates` is the output of `bucket_rates`.  Each rate column is filled on its
    own from the latest earlier slot where it is not NULL.  `time_slice_index`
    counts 10-minute steps from the earliest first slot over all pairs (1-based).
    """
    horizon = as_of + dt.timedelta(minutes=horizon_minutes)
    last_slot = horizon.replace(second=0, microsecond=0) - dt.timedelta(minutes=horizon.minute % 10)
    firsts = rates.groupBy("base", "target").agg(F.min("ts_start").alias("_first"))
    grid = (firsts
            .filter(F.col("_first") <= F.lit(last_slot))
            .select("base", "target", F.explode(F.sequence(
                F.col("_first"), ts_ntz(F.lit(last_slot)), F.expr("INTERVAL 10 MINUTES"))).alias("ts_start")))
    joined = grid.join(rates.select("base", "target", "ts_start", *RATE_COLUMNS, F.lit(True).alias("_real")),
                       ["base", "target", "ts_start"], "left")
    w = (Window.partitionBy("base", "target").orderBy("ts_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = joined.select(
        "base", "target", "ts_start",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in RATE_COLUMNS],
        F.col("_real").isNull().alias("is_filled"),
    )
    if not with_index:
        return filled
    # The earliest first slot over all pairs: one scalar from a one-row aggregate.
    global_first = firsts.agg(F.min("_first")).first()[0]
    return filled.select(
        "base", "target", "ts_start", *RATE_COLUMNS, "is_filled",
        ((F.unix_timestamp(F.col("ts_start").cast("timestamp"))
          - F.unix_timestamp(F.lit(global_first).cast("timestamp_ntz").cast("timestamp"))) / SLOT_SECONDS + 1)
        .cast("long").alias("time_slice_index"),
    )


def usd_rate_grid(quotes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(target, ts_start, rate_close) of the filled USD grid, the lookup used for valuation."""
    grid = fill_rate_gaps(bucket_rates(quotes), as_of, with_index=False)
    return grid.filter(F.col("base") == "USD").select("target", "ts_start", "rate_close")


def with_rate_at(df: DataFrame, grid: DataFrame, currency_col: str, time_col: str | object,
                 rate_alias: str = "rate") -> DataFrame:
    """Attach the grid's rate_close for the base of `currency_col` at the slot of `time_col`.

    The fill-then-equi-join is an as-of join: the grid already carries the
    latest earlier rate in every slot.
    """
    keyed = df.withColumn("_rt_target", currency_match(currency_col)).withColumn("_rt_slot", slot_10m(time_col))
    g = grid.select(F.col("target").alias("_rt_target"), F.col("ts_start").alias("_rt_slot"),
                    F.col("rate_close").alias(rate_alias))
    return keyed.join(g, ["_rt_target", "_rt_slot"], "left").drop("_rt_target", "_rt_slot")


def newest_rates(quotes: DataFrame) -> DataFrame:
    """(target, rate_close) of each target's newest bucketed quote: latest slot, scrape, id."""
    b = bucket_rates(quotes).filter(F.col("base") == "USD")
    return b.groupBy("target").agg(
        F.max_by("rate_close", F.struct("ts_start", "scraped_at", "id")).alias("rate_close"))


def value_balances(ledger: DataFrame, quotes: DataFrame) -> DataFrame:
    """Sum each account's ledger changes and value the balance at the newest rate of its base currency."""
    balances = (ledger.dropDuplicates(["id"])
                .groupBy("user_id", "app_id", "currency").agg(F.sum("change").alias("balance")))
    rates = newest_rates(quotes).select(F.col("target").alias("_cm"), F.col("rate_close").alias("_rate"))
    out = balances.withColumn("_cm", currency_match("currency")).join(rates, "_cm", "left")
    return out.select(
        "user_id", "app_id", "currency", "balance",
        F.coalesce(F.try_divide(F.col("balance"), F.col("_rate")), F.col("balance")).alias("ex_balance"),
    )
