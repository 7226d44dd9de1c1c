"""User lifecycle: first and last rows per user, milestones, weekly activity and the user profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import game_status


def ranked_first(df: DataFrame, keys: list[str], order: str, n: int, rank_col: str,
                 descending: bool = False) -> DataFrame:
    """Rows whose rank of `order` within `keys` is at most n (ties share a rank and are all kept).

    Filtering directly on the rank lets Spark place a partial per-group limit
    before the shuffle, so a user with a huge history ships only its top rows.
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    w = Window.partitionBy(*keys).orderBy(o)
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= n)


def first_five_plays(plays: DataFrame) -> DataFrame:
    return ranked_first(plays, ["user_id"], "created_at", 5, "play_rank").select(
        "user_id", "id", "created_at", "play_rank")


def last_plays(plays: DataFrame) -> DataFrame:
    return ranked_first(plays, ["user_id"], "created_at", 1, "_r", descending=True).select(
        "user_id", "id", "created_at")


def first_plays_by_type(plays_with_type: DataFrame) -> DataFrame:
    return ranked_first(plays_with_type, ["user_id", "game_type"], "created_at", 5, "play_rank").select(
        "user_id", "game_type", "id", "created_at", "play_rank")


def first_five_sessions(sessions: DataFrame) -> DataFrame:
    return ranked_first(sessions, ["user_id"], "session_start", 5, "session_rank").select(
        "session_id", "user_id", "app_id", "session_start", "session_rank")


def first_five_deposits(owned_deposits: DataFrame) -> DataFrame:
    """`owned_deposits`: processed deposit stream rows with `user_id` = resolved owner."""
    return ranked_first(owned_deposits, ["user_id"], "created_at", 5, "txn_rank").select(
        "user_id", "id", "created_at", "usd_value", "txn_rank")


def last_withdrawals(owned_withdrawals: DataFrame) -> DataFrame:
    return ranked_first(owned_withdrawals, ["user_id"], "created_at", 1, "_r", descending=True).select(
        "user_id", "id", "created_at", "status", "usd_value")


def play_milestones(plays_with_type: DataFrame) -> DataFrame:
    """First and last play time per user overall, in soft games and in hard games."""
    t = F.col("game_type")

    def of(kind):
        return F.when(t == kind, F.col("created_at"))

    return plays_with_type.groupBy("user_id").agg(
        F.min("created_at").alias("first_play_at"), F.max("created_at").alias("last_play_at"),
        F.min(of("soft")).alias("first_soft_at"), F.max(of("soft")).alias("last_soft_at"),
        F.min(of("hard")).alias("first_hard_at"), F.max(of("hard")).alias("last_hard_at"),
    )


def weighted_activity(plays: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Activity score from the last seven full days before the as-of date.

    day_k is the largest daily row (plays per user, date, app, room and game
    status) on as_of_date - k; absent days count 0.
    """
    today = as_of.date()
    start = today - dt.timedelta(days=7)
    daily = (plays.withColumn("_d", F.to_date("created_at"))
             .filter((F.col("_d") >= F.lit(start)) & (F.col("_d") < F.lit(today)))
             .groupBy("user_id", "_d", "app_id", "room_id", game_status("flags").alias("_s"))
             .agg(F.count(F.lit(1)).alias("_c")))
    return _score(daily, today)


def _score(daily: DataFrame, today: dt.date) -> DataFrame:
    back = F.datediff(F.lit(today), F.col("_d"))
    days = [F.coalesce(F.max(F.when(back == k, F.col("_c"))), F.lit(0)).cast("long").alias(f"day_{k}")
            for k in range(1, 8)]
    p = daily.groupBy("user_id").agg(*days)
    total = sum((F.col(f"day_{k}") for k in range(1, 8)), F.lit(0))
    p = p.withColumn("total", total.cast("long"))
    week = F.round(F.col("total").cast("decimal(20,0)") / F.lit(7), 2)
    l4 = F.round(sum((F.col(f"day_{k}") for k in range(1, 5)), F.lit(0)).cast("decimal(20,0)") / F.lit(4), 2)
    p = p.withColumn("_w", week).withColumn("_l4", l4)
    score = F.ceil((F.col("_w") + F.col("_l4") + F.col("day_1").cast("decimal(20,0)")) / F.lit(3))
    return p.select("user_id", *[f"day_{k}" for k in range(1, 8)], "total",
                    F.col("_w").cast("double").alias("week_avg"), F.col("_l4").cast("double").alias("l4_avg"),
                    score.cast("long").alias("activity_score"))


def user_profile(users_with_cost: DataFrame, first_deposits: DataFrame, locations: DataFrame) -> DataFrame:
    """Real and placeholder users with acquisition cost, first deposit time, and first and last OS and place.

    `users_with_cost` is the acquisition-cost allocation (one row per user and
    app); `first_deposits` has (user_id, first_deposit_at); `locations` is
    `first_last_location`.
    """
    return (users_with_cost.join(first_deposits, "user_id", "left")
            .join(locations, "user_id", "left"))
