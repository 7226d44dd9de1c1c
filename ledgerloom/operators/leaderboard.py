"""Leaderboard export: finished plays of active users with their latest place, device, wallet and payout.

Every lookup is reduced to one row per user (or per user and match) with
`max_by` before it is joined, so the export stays one row per play and no
lookup multiplies it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import codes
from ledgerloom.functions.columns import parse_fee_object, parse_prize_pool
from ledgerloom.operators.events import member_field

_PACKED = T.StructType([T.StructField("Award", T.StringType())])


def score_breakdowns(flat_awards: DataFrame) -> DataFrame:
    """(id, award_breakdown) of each play with a score award: the breakdown of its newest one."""
    award = F.from_json("event_data", _PACKED)["Award"]
    return (flat_awards.filter(member_field(award, "award_name") == "score")
            .groupBy(member_field(award, "award_match_id").alias("id"))
            .agg(F.max_by(member_field(award, "award_breakdown"), F.struct("ts", "replay_id")).alias("award_breakdown")))


def leaderboard_export(facts: DataFrame, rooms: DataFrame, flat_events: DataFrame, flat_awards: DataFrame,
                       idents: DataFrame, since: dt.datetime) -> DataFrame:
    """Finished plays created at or after `since` by users seen in telemetry.

    `facts` are settled plays (`gameplay.play_facts`).  Adds the user's
    latest country and device (newest event), the breakdown of the play's
    newest score award, the chain and address of the
    user's newest wallet identity, the reward won and the room's rake per
    player (entry fee minus the prize pool shared over the seats).
    """
    plays = facts.filter((F.col("game_status") == codes.FINISHED)
                         & (F.col("created_at") >= F.lit(since).cast("timestamp_ntz")))
    ev = flat_events.filter(F.col("user_id").isNotNull())
    latest = ev.groupBy("user_id").agg(
        F.max_by(F.struct("country", "device"), F.struct("ts", "replay_id")).alias("_l"))
    wallets = (idents.filter(F.col("ident_type").startswith("web3"))
               .groupBy("user_id").agg(
                   F.max_by(F.struct("ident_type", "ident_value"), F.struct("updated_at", "ident_value"))
                   .alias("_w")))
    fee = parse_fee_object("entry_fee")
    pool = parse_prize_pool("prize_pool")
    total = F.aggregate(F.coalesce(pool["rewards"], F.array().cast("array<double>")), F.lit(0.0),
                        lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    rake = (rooms.select("room_id", (fee["amount"] - F.try_divide(total, F.col("max_players"))).alias("rake")))
    out = (plays.join(latest, "user_id", "left_semi")
           .join(latest, "user_id", "left")
           .join(score_breakdowns(flat_awards), "id", "left")
           .join(wallets, "user_id", "left")
           .join(rake, "room_id", "left"))
    return out.select(
        "id", "match_id", "user_id", "app_id", "room_id", "created_at", "ended_at", "position", "score",
        F.col("_l.country").alias("country"), F.col("_l.device").alias("device"), "award_breakdown",
        F.regexp_replace(F.col("_w.ident_type"), r"^web3(auth)?_", "").alias("chain"),
        F.col("_w.ident_value").alias("wallet"),
        F.coalesce(F.col("prize"), F.lit(0.0)).alias("reward"), F.col("prize_currency").alias("reward_currency"),
        "rake",
    )
