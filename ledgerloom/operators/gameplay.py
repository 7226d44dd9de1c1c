"""Plays and matches: fee split, status decoding, payouts, prizes, USD economics and house take.

Every operator here takes current plays (one row per play id, see
`current.current_plays`).  Per-play logic is column expressions over parsed
JSON; the only shuffles are windows over `match_id`, whose groups are the
few players of one match, so a hot user or room never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import codes
from ledgerloom.functions.columns import (
    fake_flag, first_where, game_status, is_bonus, is_hard, is_soft,
    parse_fee_array, parse_fee_object, parse_prize_pool, seconds_between,
)
from ledgerloom.operators.fx import with_rate_at


def with_fee_columns(plays: DataFrame) -> DataFrame:
    """Plays with their fee split: first soft, bonus and hard fee, original fee, game type.

    Texts are parsed into columns of their own, so that each is parsed once, however many values are taken from it.
    """
    fees = F.col("_fees")
    parsed = plays.withColumns({"_fees": parse_fee_array("entry_fee"), "_orig": parse_fee_object("original_entry_fee")})
    parsed = parsed.withColumns({
        "_soft": first_where(fees, lambda x: is_soft(x["currency"])),
        "_bonus": first_where(fees, lambda x: is_bonus(x["currency"])),
        "_hard": first_where(fees, lambda x: is_hard(x["currency"])),
    })
    soft, bonus, hard, orig = (F.col(c) for c in ("_soft", "_bonus", "_hard", "_orig"))
    return parsed.select(
        *plays.columns,
        soft["currency"].alias("soft_currency"), soft["amount"].alias("soft_fee"),
        bonus["currency"].alias("bonus_currency"), bonus["amount"].alias("bonus_fee"),
        hard["currency"].alias("hard_currency"), hard["amount"].alias("hard_fee"),
        orig["currency"].alias("original_currency"), orig["amount"].alias("original_fee"),
        F.when(soft.isNotNull(), F.lit("soft"))
        .when(hard.isNotNull() | bonus.isNotNull(), F.lit("hard"))
        .otherwise(F.lit("unknown")).alias("game_type"),
    )


FEE_COLUMNS = ["soft_currency", "soft_fee", "bonus_currency", "bonus_fee", "hard_currency", "hard_fee",
               "original_currency", "original_fee", "game_type"]


def split_entry_fee(plays: DataFrame) -> DataFrame:
    """First soft, bonus and hard element of each play's fee array (whole array), the original fee and game type."""
    return with_fee_columns(plays).select("id", *FEE_COLUMNS)


def decode_play_status(plays: DataFrame) -> DataFrame:
    """Labelled game status (lowest set status bit) and fake/normal flag of each play."""
    return plays.select("id", "flags", game_status("flags").alias("game_status"),
                        fake_flag("flags").alias("fake_flag"))


def with_status(plays: DataFrame) -> DataFrame:
    return plays.withColumn("game_status", game_status("flags")).withColumn("fake_flag", fake_flag("flags"))


def match_status(plays: DataFrame) -> DataFrame:
    """One row per (match, fake flag, status) with the match's status count and last end time."""
    per_status = with_status(plays).groupBy("match_id", "fake_flag", "game_status").agg(
        F.count(F.lit(1)).alias("play_count"), F.max("ended_at").alias("_last"))
    w = Window.partitionBy("match_id", "fake_flag")
    return per_status.select(
        "match_id", "fake_flag", "game_status",
        F.count(F.lit(1)).over(w).alias("n_statuses"),
        F.max("_last").over(w).alias("last_ended_at"),
        "play_count",
    )


def payout_from_players(plays: DataFrame) -> DataFrame:
    """Provisional payout of each play from the statuses of its match (same match id and fake flag)."""
    p = with_status(plays)
    w = Window.partitionBy("match_id", "fake_flag")
    p = p.withColumn("_n", F.size(F.collect_set("game_status").over(w)))
    single = F.col("_n") == 1
    s = F.col("game_status")
    payout = (
        F.when(F.col("_n") > 1, F.lit("multiple_game_status_in_progress"))
        .when(s == "01. started", F.lit("game_in_progress"))
        .when(s.isin("02. cancelled", "05. expired"), F.lit("refund"))
        .when(s == "03. pending", F.lit("match_in_progress"))
        .when(s == codes.FINISHED, F.lit("win"))
        .otherwise(F.lit("unknown"))
    )
    settled = single & s.isin("03. pending", codes.FINISHED, "05. expired")
    return p.select(
        "id", "match_id", "game_status", "fake_flag", payout.alias("payout_status"),
        F.when(settled, seconds_between("created_at", "ended_at")).alias("playtime_seconds"),
        F.when(single & (s == codes.FINISHED), F.col("position")).alias("position"),
        *[c for c in plays.columns if c not in ("id", "match_id", "position")],
    )


def award_prizes(payouts: DataFrame) -> DataFrame:
    """Settle provisional wins against the prize pool (0-based position); misses become no_win."""
    pool = F.col("_pool")
    rewards = pool["rewards"]
    n = F.coalesce(F.size(rewards), F.lit(0))
    pos = F.col("position")
    is_win = F.col("payout_status") == "win"
    hit = pos.isNotNull() & (pos >= 0) & (pos < n)
    # A column of its own, so that the text is parsed once, and only where there is something to win.
    return payouts.withColumn("_pool", F.when(is_win, parse_prize_pool("prize_pool"))).select(
        "*",
        F.when(is_win & hit, F.lit("win")).when(is_win, F.lit("no_win"))
        .otherwise(F.col("payout_status")).alias("_payout"),
        F.when(is_win & hit, F.get(rewards, pos)).when(is_win, F.lit(0.0)).alias("prize"),
        F.when(is_win & hit, pool["currency"]).alias("prize_currency"),
    ).drop("payout_status", "_pool").withColumnRenamed("_payout", "payout_status")


def with_economics(plays: DataFrame, grid: DataFrame) -> DataFrame:
    """Add USD fee and prize values and the player's net per currency class.

    `plays` carries the fee columns (`with_fee_columns`) and the prize columns of
    `award_prizes`; `grid` is the filled USD rate grid.  Fees are valued at
    created_at and the prize at ended_at; a missing rate values the amount at 0.
    """
    df = with_rate_at(plays, grid, "hard_currency", "created_at", "_r_hard")
    df = with_rate_at(df, grid, "bonus_currency", "created_at", "_r_bonus")
    df = with_rate_at(df, grid, "prize_currency", "ended_at", "_r_prize")

    def usd(amount, rate):
        return F.coalesce(F.try_divide(amount, F.col(rate)), F.lit(0.0))

    prize = F.coalesce(F.col("prize"), F.lit(0.0))
    prize_is_money = is_hard("prize_currency") | is_bonus("prize_currency")
    fee_usd = usd(F.col("hard_fee"), "_r_hard") + usd(F.col("bonus_fee"), "_r_bonus")
    prize_usd = F.when(prize_is_money, usd(prize, "_r_prize")).otherwise(F.lit(0.0))
    soft_prize = F.when(is_soft("prize_currency"), prize).otherwise(F.lit(0.0))
    return (df.withColumn("fee_usd", fee_usd)
            .withColumn("prize_usd", prize_usd)
            .withColumn("soft_delta", soft_prize - F.coalesce(F.col("soft_fee"), F.lit(0.0)))
            .withColumn("usd_delta", F.col("prize_usd") - F.col("fee_usd"))
            .withColumn("earning_status", (F.col("usd_delta") > 0) | (F.col("soft_delta") > 0))
            .drop("_r_hard", "_r_bonus", "_r_prize"))


ECONOMICS_COLUMNS = ["fee_usd", "prize_usd", "usd_delta", "soft_delta", "earning_status"]


def settle_plays(plays: DataFrame) -> DataFrame:
    """Fee split, status, provisional payout and prize for current plays, all columns kept.

    Plays are hash-partitioned on match_id once; the per-match windows here
    and in `with_house_take` reuse that partitioning.
    """
    p = with_fee_columns(plays.repartition("match_id"))
    return award_prizes(payout_from_players(p))


def play_facts(plays: DataFrame, grid: DataFrame) -> DataFrame:
    """Every per-play measure the marts and risk jobs need, one row per current play."""
    return with_house_take(with_economics(settle_plays(plays), grid))


def with_house_take(economics: DataFrame) -> DataFrame:
    """Add the house take of each match (minus the summed player deltas) shared equally among its plays."""
    w = Window.partitionBy("match_id")
    has_match = F.col("match_id").isNotNull()
    n = F.count(F.lit(1)).over(w)
    return (economics
            .withColumn("house_usd", F.when(has_match, -F.sum("usd_delta").over(w) / n))
            .withColumn("house_soft", F.when(has_match, -F.sum("soft_delta").over(w) / n)))


def house_contribution(economics: DataFrame) -> DataFrame:
    """Per play: the match's house take in USD and soft currency."""
    return with_house_take(economics).select("id", "match_id", "house_usd", "house_soft")


def play_money_legs(settled: DataFrame) -> DataFrame:
    """Unsigned money legs per play: entry fee at created_at, then refund or win at updated_at.

    `settled` is `settle_plays` output (fee and prize columns on each play).
    """
    df = settled

    def leg(cur, amt):
        return F.when(F.col(cur).isNotNull(), F.struct(F.col(cur).alias("currency"), F.col(amt).alias("amount")))

    fee = F.coalesce(leg("soft_currency", "soft_fee"), leg("hard_currency", "hard_fee"),
                     leg("bonus_currency", "bonus_fee"))
    legs = F.array(
        F.when(fee.isNotNull(), F.struct(F.lit("entry_fee").alias("leg"), fee["currency"].alias("currency"),
                                         F.abs(fee["amount"]).alias("amount"), F.col("created_at").alias("leg_at"))),
        F.when(fee.isNotNull() & F.col("payout_status").isin("refund", "manual_refund"),
               F.struct(F.col("payout_status").alias("leg"), fee["currency"].alias("currency"),
                        F.abs(fee["amount"]).alias("amount"), F.col("updated_at").alias("leg_at"))),
        F.when(F.col("payout_status") == "win",
               F.struct(F.lit("win").alias("leg"), F.col("prize_currency").alias("currency"),
                        F.abs(F.col("prize")).alias("amount"), F.col("updated_at").alias("leg_at"))),
    )
    return (df.select("id", F.explode(F.filter(legs, lambda x: x.isNotNull())).alias("_l"))
            .select("id", "_l.leg", "_l.currency", "_l.amount", "_l.leg_at"))


def payout_from_matches(plays: DataFrame, matches: DataFrame) -> DataFrame:
    """Payout of plays of apps that keep match rows, from the match state code.

    `matches` has (id, app_id, status); a play's match key is app_id + '_' + id.
    No match row gives no_match_found; several different states give
    multiple_game_status_in_progress; 1 game_in_progress, 2 match_in_progress,
    3 win (provisional, with playtime and position), 4 and 5 refund, else unknown.
    """
    m = (matches.select(F.concat_ws("_", F.col("app_id"), F.col("id").cast("string")).alias("match_id"), "status")
         .groupBy("match_id").agg(F.countDistinct("status").alias("_n"), F.max("status").alias("_status")))
    p = plays.join(m, "match_id", "left")
    st = F.col("_status")
    payout = (
        F.when(F.col("_n").isNull(), F.lit("no_match_found"))
        .when(F.col("_n") > 1, F.lit("multiple_game_status_in_progress"))
        .when(st == 1, F.lit("game_in_progress"))
        .when(st == 2, F.lit("match_in_progress"))
        .when(st == 3, F.lit("win"))
        .when(st.isin(4, 5), F.lit("refund"))
        .otherwise(F.lit("unknown"))
    )
    won = (F.col("_n") == 1) & (st == 3)
    return p.select(
        "id", "match_id", "app_id", st.alias("match_state"), payout.alias("payout_status"),
        F.when(won, seconds_between("created_at", "ended_at")).alias("playtime_seconds"),
        F.when(won, F.col("position")).alias("position"),
    )


def currency_first_seen(plays: DataFrame) -> DataFrame:
    """Earliest play (least updated_at, then id) using each entry-fee currency, and its class count."""
    el = (plays.select("id", "updated_at", F.explode(parse_fee_array("entry_fee")).alias("_f"))
          .select("id", "updated_at", F.col("_f.currency").alias("currency"))
          .filter(F.col("currency").isNotNull()))
    first = el.groupBy("currency").agg(F.min(F.struct("updated_at", "id")).alias("_first"))
    n = (is_soft("currency").cast("int") + is_hard("currency").cast("int") + is_bonus("currency").cast("int"))
    return first.select("currency", F.col("_first.id").alias("first_play_id"),
                        F.col("_first.updated_at").alias("first_updated_at"), n.alias("n_classes"))


def unknown_apps(plays: DataFrame, apps: DataFrame, rooms: DataFrame) -> DataFrame:
    """App ids used by plays that are missing from the app list or the room catalogue."""
    used = plays.select("app_id").filter(F.col("app_id").isNotNull()).distinct()
    a = apps.select("app_id").distinct().withColumn("in_apps", F.lit(True))
    r = rooms.select("app_id").distinct().withColumn("in_rooms", F.lit(True))
    out = used.join(a, "app_id", "left").join(r, "app_id", "left").select(
        "app_id", F.coalesce("in_apps", F.lit(False)).alias("in_apps"),
        F.coalesce("in_rooms", F.lit(False)).alias("in_rooms"))
    return out.filter(~F.col("in_apps") | ~F.col("in_rooms"))
