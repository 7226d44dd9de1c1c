"""Device telemetry: landing rule, flattened events, sessions, device registry and places.

Telemetry JSON nests `generic_data` members that are objects on some rows
and JSON text on others.  Reading each member with a string schema yields
its JSON text in both cases (Spark renders a nested object as text), so a
second `from_json` on that text reads both forms with one expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import codes
from ledgerloom.functions.columns import JSON_OPTIONS

S = T.StringType()
LOCATION = T.StructType([
    T.StructField("ct", S), T.StructField("tz", S), T.StructField("cc", S),
    T.StructField("sub", T.ArrayType(S)), T.StructField("city", S),
])
GENERIC_MEMBERS = ("Device", "Session", "Nft_Data", "Award", "Level", "Custom")
EVENT_SCHEMA = T.StructType([
    T.StructField("_replay_id", S), T.StructField("format", S), T.StructField("name", S),
    T.StructField("user_id", S), T.StructField("os", S), T.StructField("app_version", S),
    T.StructField("device", S), T.StructField("location", LOCATION),
    T.StructField("generic_data", T.StructType([T.StructField(m, S) for m in GENERIC_MEMBERS])),
])


def parse_event(data_col: str = "data"):
    return F.from_json(F.col(data_col), EVENT_SCHEMA, JSON_OPTIONS)


def member_field(member_text, field: str):
    """A field of a generic_data member given as JSON text (object or encoded string alike)."""
    return F.from_json(member_text, T.StructType([T.StructField(field, S)]), JSON_OPTIONS)[field]


def landing_candidates(events: DataFrame, apps: DataFrame,
                       formats: tuple[str, ...] = codes.ALLOWED_EVENT_FORMATS) -> DataFrame:
    """Events of allowed apps and formats whose data parses with a non-empty replay id."""
    parsed = events.withColumn("_e", parse_event())
    return (parsed.join(apps.select("app_id").distinct(), "app_id", "left_semi")
            .filter(F.col("_e.format").isin(*formats)
                    & F.col("_e._replay_id").isNotNull() & (F.col("_e._replay_id") != ""))
            .select(F.col("_e._replay_id").alias("replay_id"), "app_id", "ts", "_ts", "_tsdate", "data"))


def first_arrivals(candidates: DataFrame) -> DataFrame:
    """One row per replay id: the earliest receive time (ties: smallest ts, then data text)."""
    best = candidates.groupBy("replay_id").agg(
        F.min(F.struct("_ts", "ts", "data", "app_id", "_tsdate")).alias("_b"))
    return best.select("replay_id", "_b.app_id", "_b.ts", "_b._ts", "_b.data", "_b._tsdate")


def land_events(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Batch definition of the landed event table (what the stream converges to)."""
    return first_arrivals(landing_candidates(events, apps))


def outside_apps(events: DataFrame, apps: DataFrame) -> DataFrame:
    """Events of apps outside the allow list, returned apart (the source is left untouched)."""
    return events.join(apps.select("app_id").distinct(), "app_id", "left_anti")


def flatten_events(landed: DataFrame, names: tuple[str, ...] = codes.EVENT_NAMES) -> DataFrame:
    """Typed event columns for allow-listed event names; one row per replay id."""
    e = landed.withColumn("_e", parse_event())
    g = F.col("_e.generic_data")
    packed = F.to_json(F.struct(*[g[m].alias(m) for m in ("Award", "Level", "Session", "Custom")]))
    return e.filter(F.col("_e.name").isin(*names)).select(
        "replay_id", "app_id", F.col("_e.name").alias("name"), "ts", "_ts",
        F.col("_e.user_id").alias("user_id"), F.col("_e.os").alias("os"),
        F.col("_e.app_version").alias("app_version"), F.col("_e.device").alias("device"),
        F.col("_e.location.city").alias("city"), F.col("_e.location.cc").alias("country"),
        member_field(g["Device"], "device_token").alias("device_token"),
        member_field(g["Session"], "session_id").alias("session_id"),
        member_field(g["Nft_Data"], "wallet_addr").alias("wallet_addr"),
        packed.alias("event_data"),
    )


def summarize_sessions(flat: DataFrame) -> DataFrame:
    """One row per given session id, user and app: span, wallet connections, place and last OS."""
    s = flat.filter(F.col("session_id").isNotNull())
    agg = s.groupBy("session_id", "user_id", "app_id").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.countDistinct(F.when(F.col("name") == "Wallet_Connected", F.col("replay_id"))).alias("wallet_connections"),
        F.count_distinct(F.col("city")).alias("_n_city"),
        F.min(F.when(F.col("city").isNotNull(), F.struct("city", F.col("country").isNull(), "country"))).alias("_place"),
        F.max_by("os", F.struct("ts", "replay_id")).alias("last_os"),
    )
    many = F.col("_n_city") > 1
    return agg.select(
        "session_id", "user_id", "app_id", "session_start", "session_end",
        F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")).alias("seconds"),
        "wallet_connections",
        F.when(many, F.lit("Unknown")).otherwise(F.col("_place.city")).alias("city"),
        F.when(many, F.lit("Unknown")).otherwise(F.col("_place.country")).alias("country"),
        "last_os",
    )


def device_registry(flat: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """(user, device token, app) with the latest receive time, merged with a stored registry.

    Triples only in the new events are NEW; triples already stored are OLD
    and keep the later of both times.  NULL, empty and 'n/a' tokens are skipped.
    """
    keys = ["user_id", "device_token", "app_id"]
    rows = (flat.filter(F.col("device_token").isNotNull() & ~F.col("device_token").isin("", "n/a"))
            .select(*keys, F.col("_ts").alias("last_seen"), F.lit(False).alias("known")))
    if previous is not None:
        rows = rows.unionByName(previous.select(*keys, "last_seen", F.lit(True).alias("known")))
    # Grouping takes equal keys together even where one of them is NULL.
    return rows.groupBy(*keys).agg(F.max("last_seen").alias("last_seen"), F.max("known").alias("known")).select(
        *keys, "last_seen", F.when(F.col("known"), "OLD").otherwise("NEW").alias("registry_status"))


def first_last_location(sessions: DataFrame) -> DataFrame:
    """OS, city and country of each user's first and last session (by start time, then session id)."""
    s = F.struct("session_start", "session_id", "last_os", "city", "country")
    agg = sessions.groupBy("user_id").agg(F.min(s).alias("_f"), F.max(s).alias("_l"))
    return agg.select(
        "user_id",
        F.col("_f.last_os").alias("first_os"), F.col("_f.city").alias("first_city"),
        F.col("_f.country").alias("first_country"),
        F.col("_l.last_os").alias("last_os"), F.col("_l.city").alias("last_city"),
        F.col("_l.country").alias("last_country"),
    )


def geo_dimension(events: DataFrame) -> DataFrame:
    """Distinct places in telemetry with a non-empty country."""
    loc = events.select(parse_event()["location"].alias("l"))
    return (loc.filter(F.col("l.cc").isNotNull() & (F.col("l.cc") != ""))
            .select(F.col("l.ct").alias("continent"), F.col("l.tz").alias("time_zone"),
                    F.col("l.cc").alias("country"), F.get(F.col("l.sub"), 0).alias("subdivision_1"),
                    F.get(F.col("l.sub"), 1).alias("subdivision_2"), F.col("l.city").alias("city"))
            .distinct())
