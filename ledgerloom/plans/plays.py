"""Jobs over the play feed: fees, statuses, payouts, prizes, USD economics; each takes (spark, tables_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import events, gameplay, leaderboard
from ledgerloom.plans.common import AS_OF, current_plays, rate_grid
from ledgerloom.plans.warehouse import Warehouse
from ledgerloom.sources.tables import Tables


def split_entry_fee(spark: SparkSession, root: str) -> DataFrame:
    return gameplay.split_entry_fee(current_plays(Tables(spark, root)))


def decode_play_status(spark: SparkSession, root: str) -> DataFrame:
    return gameplay.decode_play_status(current_plays(Tables(spark, root)))


def match_status(spark: SparkSession, root: str) -> DataFrame:
    return gameplay.match_status(current_plays(Tables(spark, root)))


def payout_from_players(spark: SparkSession, root: str) -> DataFrame:
    p = gameplay.payout_from_players(current_plays(Tables(spark, root)))
    return p.select("id", "match_id", "game_status", "payout_status", "playtime_seconds", "position")


def award_prizes(spark: SparkSession, root: str) -> DataFrame:
    p = gameplay.award_prizes(gameplay.payout_from_players(current_plays(Tables(spark, root))))
    return p.select("id", "match_id", "payout_status", "prize", "prize_currency")


def play_economics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    p = gameplay.with_economics(gameplay.settle_plays(current_plays(t)), rate_grid(t))
    return p.select("id", "match_id", *gameplay.ECONOMICS_COLUMNS)


def house_contribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gameplay.house_contribution(
        gameplay.with_economics(gameplay.settle_plays(current_plays(t)), rate_grid(t)))


def play_money_legs(spark: SparkSession, root: str) -> DataFrame:
    return gameplay.play_money_legs(gameplay.settle_plays(current_plays(Tables(spark, root))))


def currency_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return gameplay.currency_first_seen(Tables(spark, root).game_plays)


def unknown_apps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return gameplay.unknown_apps(t.game_plays, t.tenant_apps, t.game_rooms)


def leaderboard_export(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Finished plays of the last `days` days before the as-of time, for users seen in telemetry."""
    w = Warehouse(spark, root)
    awards = events.flatten_events(events.land_events(w.t.award_events, w.t.tenant_apps), ("Award",))
    return leaderboard.leaderboard_export(w.facts, w.t.game_rooms, w.flat_events, awards, w.t.player_idents,
                                          AS_OF - dt.timedelta(days=days))
