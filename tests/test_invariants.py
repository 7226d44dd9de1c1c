"""Whole-table invariants: incremental equals full, marts add up, matches balance, plans stay on the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.operators import gameplay, marts
from ledgerloom.plans import money, payments, plays
from ledgerloom.plans.warehouse import Warehouse

PLAY_KEYS = ["grain", "bucket", "user_id", "app_id", "room_id", "max_players", "payout_status", "game_type",
             "game_status", "fake_flag", "earning_status"]


def _close_join(a, b, keys, cols):
    j = a.alias("a").join(b.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "full")
    bad = None
    for c in cols:
        cond = ~(F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= 1e-6 * F.greatest(F.abs(F.col(f"a.{c}")), F.lit(1.0)))
        cond = F.coalesce(cond, ~(F.col(f"a.{c}").isNull() & F.col(f"b.{c}").isNull()))
        bad = cond if bad is None else bad | cond
    return j.filter(bad).count()


def test_hourly_play_marts_sum_to_daily(spark, tables_small):
    m = Warehouse(spark, tables_small).play_marts
    keys = [k for k in PLAY_KEYS if k not in ("grain", "bucket")]
    hours = (m.filter(F.col("grain") == "hour").withColumn("bucket", F.date_trunc("day", "bucket").cast("timestamp_ntz"))
             .groupBy("bucket", *keys).agg(F.sum("usergames_played").alias("usergames_played"),
                                           F.sum("fee_usd").alias("fee_usd")))
    days = m.filter(F.col("grain") == "day").select("bucket", *keys, "usergames_played", "fee_usd")
    assert _close_join(hours, days, ["bucket", *keys], ["usergames_played", "fee_usd"]) == 0


def test_house_take_and_player_deltas_sum_to_zero_per_match(spark, tables_small):
    facts = Warehouse(spark, tables_small).facts
    per_match = facts.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        (F.sum("usd_delta") + F.sum("house_usd")).alias("usd"), (F.sum("soft_delta") + F.sum("house_soft")).alias("soft"))
    assert per_match.filter((F.abs("usd") > 1e-6) | (F.abs("soft") > 1e-6)).count() == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, tables_small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = money.running_balance(spark, tables_small).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = money.running_balance(spark, tables_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    key = {r["id"]: r["balance"] for r in a}
    assert all(abs(key[r["id"]] - r["balance"]) < 1e-9 for r in b) and len(a) == len(b)


def test_plans_use_no_python_udf_and_no_cartesian_product(spark, tables_small):
    for df in (money.running_balance(spark, tables_small), plays.play_economics(spark, tables_small),
               payments.withdrawal_decisions(spark, tables_small), marts.play_rollup(Warehouse(spark, tables_small).facts)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_play_texts_are_parsed_once(spark, tables_small):
    settled = gameplay.settle_plays(Warehouse(spark, tables_small).plays)
    plan = settled.select("soft_fee", "bonus_fee", "hard_fee", "hard_currency", "game_type", "prize", "prize_currency")
    plan = plan._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"(mode,PERMISSIVE), {text}#") for text in ("entry_fee", "prize_pool")] == [1, 1]
