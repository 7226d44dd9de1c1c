"""Current versions of mutable source rows.

Source tables carry every version of an entity as it changed (`updated_at`)
plus exact repeats.  These operators reduce them to one row per key in a
single shuffle on the key: a window finds the newest change time, and a
grouped min/max of the whole row tells whether the newest rows agree.
Keys are play, payment or user ids, which spread evenly, so the shuffle is
not skewed by hot users or rooms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import codes
from ledgerloom.functions.columns import has_bit


def newest_rows(df: DataFrame, keys: list[str], order_col: str = "updated_at",
                prefer: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: its newest version, plus `_conflict` when different rows share the newest time.

    Exact repeats never count as a conflict.  Among conflicting rows the pick
    prefers the greatest `prefer` columns, then the greatest remaining values,
    so the result never depends on partitioning.
    """
    others = [c for c in df.columns if c not in keys and c != order_col and c not in prefer]
    w = Window.partitionBy(*keys)
    top = df.withColumn("_newest", F.max(order_col).over(w)).filter(F.col(order_col) == F.col("_newest"))
    picked = top.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in (*prefer, *others)])).alias("_hi"),
        F.min(F.struct(*[F.col(c) for c in (*prefer, *others)])).alias("_lo"),
        F.max(order_col).alias(order_col),
    )
    return picked.select(
        *keys,
        order_col,
        *[F.col(f"_hi.{c}").alias(c) for c in (*prefer, *others)],
        (~F.col("_hi").eqNullSafe(F.col("_lo"))).alias("_conflict"),
    ).select(*df.columns, "_conflict")


def current_plays(plays: DataFrame) -> DataFrame:
    """Newest version of each play; ids whose newest time holds different rows are dropped."""
    return newest_rows(plays, ["id"]).filter(~F.col("_conflict")).drop("_conflict")


def plays_of_matches(plays: DataFrame, matches: DataFrame) -> DataFrame:
    """Current plays that stand in one of `matches` (distinct match_id), whatever match their older versions name."""
    ids = plays.join(matches, "match_id", "left_semi").select("id").distinct()
    return current_plays(plays.join(ids, "id", "left_semi")).join(matches, "match_id", "left_semi")


def current_users(players: DataFrame) -> DataFrame:
    """Newest version of each user; ties go to the greatest flags (then the greatest row)."""
    return newest_rows(players, ["user_id"], prefer=("flags",))


def valid_users(players: DataFrame) -> DataFrame:
    """Users whose current row has the valid-user flag bit set: one column `user_id`."""
    return (current_users(players)
            .filter(has_bit("flags", codes.VALID_USER_BIT))
            .select("user_id"))


def current_payments(payments: DataFrame) -> DataFrame:
    """Newest version of each payment (exact repeats collapse; ties pick the greatest row)."""
    return newest_rows(payments, ["id"]).drop("_conflict")


def user_company(players: DataFrame) -> DataFrame:
    """(user_id, company_id) from each user's current row."""
    return current_users(players).select("user_id", "company_id")


def user_apps(players: DataFrame, apps: DataFrame) -> DataFrame:
    """(user_id, app_id) for every app of the company on the user's current row."""
    return (user_company(players)
            .join(apps.select("company_id", "app_id"), "company_id")
            .select("user_id", "app_id"))


def distinct_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with exact repeats collapsed (rows equal in id are copies, so one row per id)."""
    return ledger.dropDuplicates(["id"])
