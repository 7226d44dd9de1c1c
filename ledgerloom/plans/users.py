"""User, attribution and lifecycle jobs; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import attribution, cohorts, current, dimensions, events, lifecycle
from ledgerloom.plans.common import AS_OF
from ledgerloom.plans.warehouse import Warehouse


def extract_attribution(spark: SparkSession, root: str) -> DataFrame:
    return attribution.extract_attribution(Warehouse(spark, root).t.players)


def load_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).spend


def attribute_users(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).attributed


def attribution_census(spark: SparkSession, root: str) -> DataFrame:
    return attribution.attribution_census(Warehouse(spark, root).attributed)


def daily_signups(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).signups


def cost_per_lead(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).cpl


def placeholder_users(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).placeholders


def allocate_acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).users_with_cost


def app_dimension(spark: SparkSession, root: str) -> DataFrame:
    t = Warehouse(spark, root).t
    return dimensions.app_dimension(t.tenant_apps, t.ad_spend_sheet)


def room_dimension(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.room_dimension(Warehouse(spark, root).t.game_rooms)


def room_prize_positions(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.room_prize_positions(Warehouse(spark, root).t.game_rooms)


def identity_bridge(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return dimensions.identity_bridge(w.accepted_users, w.t.player_idents)


def first_five_plays(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.first_five_plays(Warehouse(spark, root).plays)


def last_plays(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.last_plays(Warehouse(spark, root).plays)


def first_plays_by_type(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.first_plays_by_type(Warehouse(spark, root).plays_with_type)


def play_milestones(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.play_milestones(Warehouse(spark, root).plays_with_type)


def weighted_activity(spark: SparkSession, root: str) -> DataFrame:
    return lifecycle.weighted_activity(Warehouse(spark, root).plays, AS_OF)


def user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Real and placeholder users with acquisition cost, first processed deposit, and first and last place."""
    w = Warehouse(spark, root)
    # A deposit's time needs no exchange rate, so the payments are not valued.
    deposits = current.current_payments(w.t.wallet_payments).filter("type = 'deposit' AND status = 3")
    owners = w.owners.filter("owner_user_id != 'NA'").select("id", F.col("owner_user_id").alias("user_id"))
    first_dep = (deposits.select("id", "created_at").join(owners, "id").groupBy("user_id")
                 .agg(F.min("created_at").alias("first_deposit_at")))
    places = events.first_last_location(w.sessions)
    return lifecycle.user_profile(w.users_with_cost, first_dep, places)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """What share of each app's new users came back one, seven and thirty days later."""
    w = Warehouse(spark, root)
    return cohorts.retention_cohorts(w.accepted_users, w.plays, w.sessions, AS_OF.date())


def user_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Every user's first five and latest plays, plays by type, sessions, deposits and withdrawals."""
    w = Warehouse(spark, root)
    return cohorts.user_lifecycle(cohorts.lifecycle_events(w.plays_with_type, w.sessions, w.owned_streams))


def channel_payback(spark: SparkSession, root: str) -> DataFrame:
    """What each channel's monthly signups cost, and what those users paid, withdrew and earned the house."""
    w = Warehouse(spark, root)
    return cohorts.channel_payback(w.users_with_cost, w.owned_streams, w.facts)


def extract_profiles(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.extract_profiles(Warehouse(spark, root).t.app_profiles)
