"""What groups of users did over time: retention, lifecycle events and what marketing channels pay back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.windows import running_sum

RETENTION_DAYS = (1, 7, 30)
FIRST_EVENTS = 5


def retention_cohorts(users: DataFrame, plays: DataFrame, sessions: DataFrame, as_of: dt.date) -> DataFrame:
    """Per app and signup day, the share of new users who were active one, seven and thirty days later.

    A user is active on a day with a play or a session in the app.  Shares of
    days that are not over by `as_of` are NULL.
    """
    signups = users.select("app_id", "user_id", F.to_date("created_at").alias("signup_date")).distinct()
    active = (plays.select("app_id", "user_id", F.to_date("created_at").alias("day"))
              .unionByName(sessions.select("app_id", "user_id", F.to_date("session_start").alias("day"))).distinct())
    came_back = (signups.join(active, ["app_id", "user_id"])
                 .withColumn("after", F.date_diff("day", "signup_date"))
                 .filter(F.col("after").isin(*RETENTION_DAYS))
                 .groupBy("app_id", "signup_date").pivot("after", list(RETENTION_DAYS)).count())
    totals = signups.groupBy("app_id", "signup_date").agg(F.count("*").alias("users"))

    def share(days: int) -> F.Column:
        over = F.date_add("signup_date", days) < F.lit(as_of)
        return F.when(over, F.coalesce(F.col(str(days)), F.lit(0)) / F.col("users")).alias(f"day_{days}")

    return totals.join(came_back, ["app_id", "signup_date"], "left").select(
        "app_id", "signup_date", "users", *[share(d) for d in RETENTION_DAYS])


def lifecycle_events(plays: DataFrame, sessions: DataFrame, payments: DataFrame) -> DataFrame:
    """Plays (all, and by game type), sessions, deposits and withdrawals in one shape."""
    play = plays.select(
        F.explode(F.array(F.lit("play"), F.concat(F.lit("play_"), "game_type"))).alias("stream"), "user_id", "app_id",
        F.col("id").cast("string").alias("event_id"), F.col("created_at").alias("event_at"))
    session = sessions.select(F.lit("session").alias("stream"), "user_id", "app_id",
                              F.col("session_id").cast("string").alias("event_id"),
                              F.col("session_start").alias("event_at"))
    payment = payments.filter(F.col("stream").isin("deposit", "withdraw")).select(
        "stream", "user_id", "app_id", F.col("id").cast("string").alias("event_id"), F.col("created_at").alias("event_at"))
    return (play.unionByName(session).unionByName(payment)
            .filter(F.col("user_id").isNotNull() & (F.col("user_id") != "NA")))


def user_lifecycle(events: DataFrame) -> DataFrame:
    """Each user's first five and latest events of each stream, ties kept.

    Ranks come from running counts of events by time, added up day by day, so
    a user with very many events is spread over as many tasks as days.
    """
    by = ["stream", "user_id"]
    times = events.groupBy(*by, "event_at").agg(F.count("*").cast("double").alias("_n"))
    upto = running_sum(times, by, ["event_at"], "_n", "_upto", F.to_date("event_at"))
    totals = events.groupBy(*by).agg(F.count("*").alias("_all"))
    ranks = upto.join(totals, by).select(
        *by, "event_at", (F.col("_upto") - F.col("_n") + 1).cast("int").alias("first_rank"),
        (F.col("_all") - F.col("_upto") + 1).cast("int").alias("last_rank"))
    kept = ranks.filter((F.col("first_rank") <= FIRST_EVENTS) | (F.col("last_rank") == 1))
    return events.join(kept, [*by, "event_at"]).select(
        "stream", "user_id", "app_id", "event_id", "event_at", "first_rank", "last_rank")


def channel_payback(users_with_cost: DataFrame, payments: DataFrame, facts: DataFrame) -> DataFrame:
    """Per app, channel and signup month: what the users cost, and what they paid, withdrew and earned the house."""
    key = ["user_id", "app_id"]
    deposit = F.col("stream") == "deposit"
    withdrawal = (F.col("stream") == "withdraw") & (F.col("status") == 3)
    paid = payments.groupBy(*key).agg(
        F.max(deposit.cast("int")).alias("depositor"),
        F.sum(F.when(deposit, F.col("usd_value"))).alias("deposits_usd"),
        F.sum(F.when(withdrawal, F.col("usd_value"))).alias("withdrawals_usd"))
    house = facts.groupBy(*key).agg(F.sum("house_usd").alias("house_usd"))
    rows = users_with_cost.join(paid, key, "left").join(house, key, "left")

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0.0))

    return rows.groupBy("app_id", "identifier", F.trunc("signup_date", "month").alias("cohort_month")).agg(
        F.count_if(~F.col("is_placeholder")).alias("users"), total("cpl").alias("acquisition_cost"),
        F.count_if(F.col("depositor") == 1).alias("depositors"), total("deposits_usd").alias("deposits_usd"),
        total("withdrawals_usd").alias("withdrawals_usd"), total("house_usd").alias("house_usd"),
    ).withColumn("payback", F.col("house_usd") / F.nullif(F.col("acquisition_cost"), F.lit(0.0)))
