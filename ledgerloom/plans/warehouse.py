"""The gaming-wallet warehouse as a graph of lazily built DataFrames.

`Warehouse(spark, root)` reads the source tables of one folder and exposes
each derived table (current plays, play facts, valued payments, sessions,
attribution, ...) as a property built on first use.  Properties only build
logical plans; nothing runs until a job writes or collects a result, so a
job that needs three tables plans only those three.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import (
    attribution, current, events, gameplay, ledger, marts, payments, quality, risk,
)
from ledgerloom.plans.common import AS_OF
from ledgerloom.operators import fx
from ledgerloom.sources.sinks import new_job_folder
from ledgerloom.sources.tables import Tables


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                 thresholds: risk.RiskThresholds = risk.DEFAULTS, materialize: bool = True):
        self.spark = spark
        self.t = Tables(spark, root)
        self.as_of = as_of
        self.thresholds = thresholds
        self.materialize = materialize
        self._folder: str | None = None
        self._n = 0

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a table that several jobs reuse to the shared checkpoint folder and read it back.

        This cuts the lineage: downstream plans start from the written files
        instead of re-planning and recomputing the whole chain, and a lost
        executor never forces the chain to run again.
        """
        if not self.materialize:
            return df
        if self._folder is None:
            self._folder = new_job_folder(self.spark, "warehouse")
        self._n += 1
        path = f"{self._folder}/t{self._n:03d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # -- exchange rates -------------------------------------------------
    @cached_property
    def grid(self) -> DataFrame:
        # Written once and read back: the file scan carries its size, so the planner broadcasts the grid
        # only when it is under the broadcast threshold and uses a shuffle join otherwise.
        return self._keep(fx.usd_rate_grid(self.t.fx_quotes, self.as_of))

    # -- plays ----------------------------------------------------------
    @cached_property
    def plays(self) -> DataFrame:
        return current.current_plays(self.t.game_plays)

    @cached_property
    def settled(self) -> DataFrame:
        """Plays with fees, status and payout, but without any value in USD."""
        return gameplay.settle_plays(self.plays)

    @cached_property
    def facts(self) -> DataFrame:
        return self._keep(gameplay.play_facts(self.plays, self.grid))

    @cached_property
    def plays_with_type(self) -> DataFrame:
        return gameplay.with_fee_columns(self.plays)

    @cached_property
    def play_marts(self) -> DataFrame:
        return marts.play_rollup(self.facts)

    # -- users and identities ---------------------------------------------
    @cached_property
    def accepted_users(self) -> DataFrame:
        return quality.accepted_users(self.t.players, self.t.tenant_apps)

    @cached_property
    def spend(self) -> DataFrame:
        return attribution.load_ad_spend(self.t.ad_spend_sheet)

    @cached_property
    def attributed(self) -> DataFrame:
        return attribution.attribute_users(self.accepted_users, self.t.ad_spend_sheet)

    @cached_property
    def signups(self) -> DataFrame:
        return attribution.daily_signups(self.attributed)

    @cached_property
    def cpl(self) -> DataFrame:
        return attribution.cost_per_lead(self.spend, self.signups)

    @cached_property
    def placeholders(self) -> DataFrame:
        return attribution.placeholder_users(self.cpl)

    @cached_property
    def users_with_cost(self) -> DataFrame:
        return attribution.allocate_acquisition_cost(self.attributed, self.cpl, self.placeholders)

    # -- ledger -----------------------------------------------------------
    @cached_property
    def valued_ledger(self) -> DataFrame:
        return ledger.value_ledger(self.t.money_ledger, self.grid)

    @cached_property
    def non_payment(self) -> DataFrame:
        return ledger.non_payment_ledger(self.valued_ledger)

    # -- payments ---------------------------------------------------------
    @cached_property
    def valued_payments(self) -> DataFrame:
        return self._keep(payments.value_payments(self.t.wallet_payments, self.grid, self.as_of))

    @cached_property
    def owners(self) -> DataFrame:
        t = self.t
        return self._keep(payments.resolve_payment_owner(t.wallet_payments, t.player_idents, t.players,
                                                         t.tenant_apps, t.money_ledger))

    @cached_property
    def streams(self) -> DataFrame:
        return payments.payment_streams(self.valued_payments)

    @cached_property
    def owned_streams(self) -> DataFrame:
        own = self.owners.select("id", F.col("owner_user_id").alias("user_id"))
        return self.streams.join(own, "id", "left")

    def owned_stream(self, name: str) -> DataFrame:
        s = self.owned_streams.filter(F.col("stream") == name)
        return s.filter(F.col("user_id").isNotNull() & (F.col("user_id") != "NA"))

    # -- telemetry --------------------------------------------------------
    @cached_property
    def landed_events(self) -> DataFrame:
        return events.land_events(self.t.device_events, self.t.tenant_apps)

    @cached_property
    def flat_events(self) -> DataFrame:
        return self._keep(events.flatten_events(self.landed_events))

    @cached_property
    def sessions(self) -> DataFrame:
        return events.summarize_sessions(self.flat_events)

    # -- withdrawal risk --------------------------------------------------
    @cached_property
    def queues(self) -> DataFrame:
        return risk.withdrawal_queues(self.valued_payments, self.as_of)

    @cached_property
    def pending(self) -> DataFrame:
        return self.queues.filter(F.col("queue") == "pending")

    @cached_property
    def win_rates(self) -> DataFrame:
        return risk.user_win_rates(self.settled)

    @cached_property
    def depositors(self) -> DataFrame:
        return risk.depositor_totals(self.valued_payments)

    @cached_property
    def device_sharing(self) -> DataFrame:
        return risk.shared_devices(self.flat_events, gameplay.with_status(self.plays_with_type), self.thresholds)

    @cached_property
    def score_bands(self) -> DataFrame:
        return risk.score_gap_bands(self.settled, self.as_of, self.thresholds)

    @cached_property
    def abnormal(self) -> DataFrame:
        return risk.abnormal_matches(self.settled, self.score_bands)

    def risk_features(self, confiscate: bool = False) -> DataFrame:
        """One row per pending request with every decision input (missing features count 0 / false).

        Shared payout addresses and abnormal scores are looked up only for the `confiscate` rules.
        """
        th = self.thresholds
        owner = self.owners.select("id", F.col("owner_user_id").alias("user_id"))
        req = self.pending.select("id", "app_id", "ident_value", "ex_amount", "created_at").join(owner, "id", "left")
        dep = self.depositors.select("ident_value", "app_id", "deposits_usd", "withdrawals_usd")
        dev = self.device_sharing
        hours = risk.age_requests(self.pending, self.as_of).select("id", "working_hours")
        wr = (self.win_rates.filter((F.col("game_type") == "hard") & (F.col("fake_flag") == "normal"))
              .select("app_id", "user_id", "win_rate"))
        f = (req.join(dep, ["ident_value", "app_id"], "left")
             .join(dev, ["app_id", "user_id"], "left")
             .join(hours, "id", "left")
             .join(wr, ["app_id", "user_id"], "left"))
        if confiscate:
            f = f.join(self._shared_addresses(), ["app_id", "ident_value"], "left").join(
                self._abnormal_users(), "user_id", "left")
        else:
            f = f.withColumns({"shared_address": F.lit(False), "abnormal_score_diff": F.lit(False)})
        return f.select(
            "id", "app_id", "user_id", "ident_value", "ex_amount", "created_at",
            F.coalesce("deposits_usd", F.lit(0.0)).alias("deposits_usd"),
            F.coalesce("withdrawals_usd", F.lit(0.0)).alias("withdrawals_usd"),
            F.coalesce("other_users", F.lit(0)).cast("long").alias("other_users"),
            "working_hours", "win_rate",
            F.coalesce("shared_address", F.lit(False)).alias("shared_address"),
            F.coalesce("abnormal_score_diff", F.lit(False)).alias("abnormal_score_diff"),
        )

    def _shared_addresses(self) -> DataFrame:
        return (risk.shared_addresses(self.t.wallet_payments).select("app_id", "ident_value").distinct()
                .withColumn("shared_address", F.lit(True)))

    def _abnormal_users(self) -> DataFrame:
        th = self.thresholds
        costly = (F.col("game_type") == "hard") & (F.coalesce("hard_fee", F.lit(0.0)) > th.abnormal_fee_floor)
        return (self.abnormal.join(self.settled.filter(costly).select("id"), "id")
                .groupBy("user_id").agg(F.countDistinct("match_id").alias("_abn"))
                .select("user_id", (F.col("_abn") > th.min_abnormal_matches).alias("abnormal_score_diff")))

    @cached_property
    def decisions(self) -> DataFrame:
        return self._keep(risk.decide_withdrawals(self.risk_features(), self.thresholds))

    @cached_property
    def budgets(self) -> DataFrame:
        return self.t.tenant_apps.select("app_id", F.lit(self.thresholds.daily_budget).alias("budget"))

    @cached_property
    def budgeted(self) -> DataFrame:
        today = self.queues.filter(F.col("queue") == "approved_today")
        return risk.apply_daily_budget(self.decisions, today, self.budgets)

    @cached_property
    def actions(self) -> DataFrame:
        return risk.withdrawal_actions(self.budgeted, self.decisions, self.t.player_idents)
