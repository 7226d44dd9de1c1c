"""Dimensions and semi-structured projections: apps, rooms, prize positions, identities, profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import codes
from ledgerloom.functions.columns import JSON_OPTIONS, has_bit, parse_fee_object, parse_prize_pool
from ledgerloom.operators.current import newest_rows


def strip_spaces(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def app_dimension(apps: DataFrame, spend_tenants: DataFrame) -> DataFrame:
    """One row per app with its company, trimmed description and whether it has a spend sheet."""
    tenants = spend_tenants.select(F.col("tenant").alias("app_id")).distinct().withColumn("_s", F.lit(True))
    return apps.join(tenants, "app_id", "left").select(
        "app_id", "app_name", "company_id", "company_name",
        strip_spaces(F.col("description")).alias("description"),
        F.coalesce(F.col("_s"), F.lit(False)).alias("has_spend_sheet"),
    )


def _number_text(c):
    """Readable number text: integral values without a decimal point."""
    return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))


def room_dimension(rooms: DataFrame) -> DataFrame:
    """Fee, prize currency, total rewards, a readable label and decoded flag bits per room."""
    fee = parse_fee_object("entry_fee")
    pool = parse_prize_pool("prize_pool")
    rewards = pool["rewards"]
    total = F.coalesce(F.aggregate(rewards, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))),
                       F.lit(0.0))
    r = rooms.select(
        "room_id", "app_id", "max_players", "flags",
        fee["currency"].alias("fee_currency"), fee["amount"].alias("fee_amount"),
        pool["currency"].alias("prize_currency"), total.alias("total_rewards"),
        F.coalesce(F.size(rewards), F.lit(0)).alias("reward_count"),
    )
    label = F.concat(
        F.coalesce(F.col("max_players").cast("string"), F.lit("")), F.lit("P - [E:"),
        F.coalesce(F.col("fee_currency"), F.lit("")), F.lit(":"),
        F.coalesce(_number_text(F.col("fee_amount")), F.lit("")), F.lit("] [P:"),
        F.coalesce(F.col("prize_currency"), F.lit("")), F.lit(":"),
        _number_text(F.col("total_rewards")), F.lit("]"),
    )
    return r.select(
        "room_id", "app_id", "fee_currency", "fee_amount", "prize_currency", "total_rewards", "reward_count",
        label.alias("label"),
        has_bit("flags", codes.ROOM_DELETED_BIT).alias("is_deleted"),
        has_bit("flags", codes.ROOM_NON_PAYING_BIT).alias("is_non_paying"),
        has_bit("flags", codes.ROOM_FAKE_ALLOWED_BIT).alias("fake_allowed"),
    )


def room_prize_positions(rooms: DataFrame) -> DataFrame:
    """One row per room and 1-based prize position with its winnings; rooms without rewards drop out."""
    pool = parse_prize_pool("prize_pool")
    e = rooms.select("room_id", pool["currency"].alias("currency"),
                     F.posexplode(pool["rewards"]).alias("_pos", "winnings"))
    return e.select(
        "room_id", (F.col("_pos") + 1).alias("position"), "winnings", "currency",
        F.md5(F.concat_ws("|", F.col("room_id"), (F.col("_pos") + 1).cast("string"))).alias("surrogate_key"),
    )


def unify_room_catalogs(legacy_rooms: DataFrame, rooms: DataFrame) -> DataFrame:
    """Align a flat legacy room catalogue with the JSON one.

    Rewards become a map keyed by 1-based position and `prize_amount` is the
    first reward.  Legacy rows already carry flat fee and prize columns and a
    rewards JSON array in `prize_pool`.
    """
    def rewards_map(arr):
        return F.map_from_entries(F.transform(arr, lambda x, i: F.struct((i + 1).cast("string"), x)))

    pool = parse_prize_pool("prize_pool")
    fee = parse_fee_object("entry_fee")
    modern = rooms.select(
        "room_id", "app_id", "max_players", "flags", "created_at", "updated_at",
        fee["currency"].alias("fee_currency"), fee["amount"].alias("fee_amount"),
        pool["currency"].alias("prize_currency"), F.get(pool["rewards"], 0).alias("prize_amount"),
        rewards_map(F.coalesce(pool["rewards"], F.array().cast("array<double>"))).alias("rewards"),
        F.lit("json").alias("catalog"),
    )
    legacy_rewards = F.from_json(F.col("prize_pool"), T.ArrayType(T.DoubleType()), JSON_OPTIONS)
    legacy = legacy_rooms.select(
        "room_id", "app_id", "max_players", "flags", "created_at", "updated_at",
        F.col("fee_cur").alias("fee_currency"), F.col("fee_amt").alias("fee_amount"),
        F.col("prize_cur").alias("prize_currency"),
        F.coalesce(F.get(legacy_rewards, 0), F.col("prize_amt")).alias("prize_amount"),
        rewards_map(F.coalesce(legacy_rewards, F.array().cast("array<double>"))).alias("rewards"),
        F.lit("legacy").alias("catalog"),
    )
    return modern.unionByName(legacy, allowMissingColumns=True)


def identity_bridge(accepted_users: DataFrame, idents: DataFrame) -> DataFrame:
    """(user_id, app_id, ident_value) for every app of an accepted user and every identity value."""
    return (accepted_users.select("user_id", "app_id").distinct()
            .join(idents.select("user_id", "ident_value").distinct(), "user_id")
            .select("user_id", "app_id", "ident_value").distinct())


def identity_bridge_delta(bridge: DataFrame | None, all_users: DataFrame, new_users: DataFrame,
                          all_idents: DataFrame, new_idents: DataFrame) -> DataFrame:
    """Keep the bridge current: (all users x new identities) U (new users x all identities) U stored rows."""
    fresh = identity_bridge(all_users, new_idents).unionByName(identity_bridge(new_users, all_idents))
    if bridge is not None:
        fresh = fresh.unionByName(bridge.select("user_id", "app_id", "ident_value"))
    return fresh.distinct()


PROFILE = T.StructType([T.StructField("n", T.StringType()), T.StructField("p", T.StringType()),
                        T.StructField("d", T.StringType())])
PROFILE_BOARD = T.StructType([T.StructField("board", T.StructType([
    T.StructField("is_connected", T.BooleanType()),
    T.StructField("wallets", T.ArrayType(T.StructType([
        T.StructField("address", T.StringType()), T.StructField("chain", T.StringType()),
        T.StructField("is_active", T.BooleanType()), T.StructField("time", T.StringType())]))),
]))])
# Connection-date forms seen in profile data: day first with slashes, dashes
# or dots, then month first.
PROFILE_DATE_FORMATS = ("d/M/yyyy", "d-M-yyyy", "d.M.yyyy", "M/d/yyyy")


def extract_profiles(profiles: DataFrame, date_formats: tuple[str, ...] = PROFILE_DATE_FORMATS) -> DataFrame:
    """Name, picture and first linked wallet from each user's newest profile text in each app.

    The text is JSON whose member `d` holds more JSON inside a string.  A
    missing or damaged text gives a row without values.  The wallet's date is
    read from the text before the time of day, by the first form that fits.
    """
    newest = newest_rows(profiles, ["user_id", "app_id"]).drop("_conflict")
    outer = newest.withColumn("_p", F.from_json("data", PROFILE, JSON_OPTIONS))
    rows = outer.withColumn("_b", F.from_json("_p.d", PROFILE_BOARD, JSON_OPTIONS)["board"])
    wallet = F.get(F.col("_b.wallets"), 0)
    day = F.regexp_extract(wallet["time"], r"^\s*([0-9]+[/.-][0-9]+[/.-][0-9]+)", 1)
    return rows.select(
        "user_id", "app_id", F.trim("_p.n").alias("name"), F.col("_p.p").alias("picture"),
        F.col("_b.is_connected").alias("connected"), wallet["address"].alias("wallet_address"),
        wallet["chain"].alias("wallet_chain"), wallet["is_active"].alias("wallet_active"),
        F.coalesce(*[F.try_to_date(day, f) for f in date_formats]).alias("wallet_connected_on"),
    )


def enrich_escrow(escrow: DataFrame, apps: DataFrame, launch_ts: dt.datetime) -> DataFrame:
    """Token escrow rows with the app name and whether they were created at or after launch."""
    names = apps.select("app_id", "app_name").distinct()
    return escrow.join(names, "app_id", "left").withColumn(
        "after_launch", F.col("created_at") >= F.lit(launch_ts).cast("timestamp_ntz"))
