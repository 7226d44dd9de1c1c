"""Marketing attribution: install fields, channel mapping, signups, cost per lead and placeholders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import JSON_OPTIONS, bracket
from ledgerloom.operators.current import current_users

ATTR_KEYS = ("af_status", "media_source", "af_channel", "campaign", "campaign_id", "af_adset_id")
ATTR_FIELDS = ("attr_status", "attr_media_source", "attr_channel", "attr_campaign", "attr_campaign_id",
               "attr_adset_id")
ATTR_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in (*ATTR_KEYS, "install_time")])


def attribution_columns(json_col: str = "attribution") -> list:
    """The six bracketed attribution fields and install time parsed from the attribution JSON."""
    a = F.from_json(F.col(json_col), ATTR_SCHEMA, JSON_OPTIONS)
    cols = [bracket(a[k], "Undefined" if k == "af_status" else "").alias(f)
            for k, f in zip(ATTR_KEYS, ATTR_FIELDS)]
    install = F.try_to_timestamp(a["install_time"], F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return cols + [install.alias("install_time")]


def extract_attribution(players: DataFrame) -> DataFrame:
    """Bracketed install attribution of each user's current row."""
    return current_users(players).select("user_id", *attribution_columns())


def load_ad_spend(sheet: DataFrame) -> DataFrame:
    """Unpivot the wide spend sheet into (tenant, spend_date, source, identifier, cost).

    Every column after `total` is an ad source; NULL cells are dropped and
    zero cells kept; rows whose date does not parse as DD/MM/YYYY are dropped.
    """
    cols = sheet.columns
    sources = cols[cols.index("total") + 1:]
    parsed = sheet.withColumn("spend_date", F.try_to_date(F.col("date"), "dd/MM/yyyy")) \
        .filter(F.col("spend_date").isNotNull())
    long = parsed.unpivot(["tenant", "spend_date"], sources, "source", "cost")
    return (long.filter(F.col("cost").isNotNull())
            .select("tenant", "spend_date", "source", F.lower("source").alias("identifier"),
                    F.col("cost").cast("double").alias("cost")))


def tenant_channels(sheet: DataFrame) -> DataFrame:
    """(tenant, identifier) of every source with a value on at least one of the tenant's rows, whatever its date."""
    cols = sheet.columns
    long = sheet.unpivot(["tenant"], cols[cols.index("total") + 1:], "source", "cost")
    return long.filter(F.col("cost").isNotNull()).select("tenant", F.lower("source").alias("identifier")).distinct()


def attribute_users(accepted_users: DataFrame, sheet: DataFrame) -> DataFrame:
    """Channel identifier of each (user, app): the lower-case media source when the app uses it, else 'null'.

    `accepted_users` holds one row per (user_id, app_id) with the user's
    current `attribution` and `created_at`; `sheet` is the wide spend sheet.
    """
    u = accepted_users.select("user_id", "app_id", "created_at", *attribution_columns())
    media = F.lower(F.regexp_replace(F.col("attr_media_source"), r"^\[|\]$", ""))
    ch = tenant_channels(sheet).select(F.col("tenant").alias("app_id"), F.col("identifier").alias("_media"),
                                       F.lit(True).alias("_mapped"))
    j = u.withColumn("_media", media).join(ch, ["app_id", "_media"], "left")
    return j.select(
        "user_id", "app_id",
        F.when(F.col("_mapped"), F.col("_media")).otherwise(F.lit("null")).alias("identifier"),
        *ATTR_FIELDS,
        F.to_date("created_at").alias("signup_date"),
    )


def attribution_census(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("app_id", "identifier", *ATTR_FIELDS).agg(F.count(F.lit(1)).alias("user_count"))


def daily_signups(attributed: DataFrame) -> DataFrame:
    return (attributed.filter(F.col("identifier") != "null")
            .groupBy("app_id", "signup_date", "identifier").agg(F.count(F.lit(1)).alias("users")))


def cost_per_lead(spend: DataFrame, signups: DataFrame) -> DataFrame:
    """Cost per signup of each non-zero spend row; spend without signups is tagged 'dummy' (users 1)."""
    s = signups.select(F.col("app_id").alias("tenant"), F.col("signup_date").alias("spend_date"),
                       "identifier", F.col("users").alias("_users"))
    j = spend.filter(F.col("cost") != 0).join(s, ["tenant", "spend_date", "identifier"], "left")
    users = F.coalesce(F.col("_users"), F.lit(1)).cast("long")
    return j.select(
        "tenant", "spend_date", "identifier", "cost", users.alias("users"),
        (F.col("cost") / users).alias("cpl"),
        F.when(F.col("_users").isNull(), F.lit("dummy")).otherwise(F.lit("ok")).alias("tag"),
    )


def placeholder_users(cpl: DataFrame) -> DataFrame:
    """One placeholder user 'dummy_<n>' per spend row without signups, numbered by (date, identifier, tenant).

    Numbering is dense and global without a single-task window: rows are
    numbered within their date, and each date is offset by the count of all
    earlier dates (a table with one row per date).
    """
    d = cpl.filter(F.col("tag") == "dummy").select("tenant", "spend_date", "identifier", "cpl")
    within = Window.partitionBy("spend_date").orderBy("identifier", "tenant")
    d = d.withColumn("_k", F.row_number().over(within))
    per_date = d.groupBy("spend_date").agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_date.select(
        "spend_date",
        F.coalesce(F.sum("_c").over(Window.orderBy("spend_date")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    n = d.join(offsets, "spend_date").select(
        (F.col("_off") + F.col("_k")).alias("_n"), "tenant", "spend_date", "identifier", "cpl")
    return n.select(F.concat(F.lit("dummy_"), F.col("_n").cast("string")).alias("user_id"),
                    "tenant", "spend_date", "identifier", "cpl")


def allocate_acquisition_cost(attributed: DataFrame, cpl: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Every user with the cost per lead of their signup day and channel, plus the placeholder users."""
    ok = cpl.filter(F.col("tag") == "ok").select(
        F.col("tenant").alias("app_id"), F.col("spend_date").alias("signup_date"), "identifier",
        F.col("cpl"))
    real = attributed.select("user_id", "app_id", "identifier", "signup_date") \
        .join(ok, ["app_id", "signup_date", "identifier"], "left") \
        .select("user_id", "app_id", "identifier", "signup_date", "cpl", F.lit(False).alias("is_placeholder"))
    dummies = placeholders.select("user_id", F.col("tenant").alias("app_id"), "identifier",
                                  F.col("spend_date").alias("signup_date"), "cpl",
                                  F.lit(True).alias("is_placeholder"))
    return real.unionByName(dummies)
