"""Row-level entitlement: which merchants a portal user may see.

The user, membership and merchant tables are small dimensions; entitlement is computed as
joins so it also applies to a whole table of requests at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def entitled_rows(users: DataFrame, memberships: DataFrame, merchants: DataFrame) -> DataFrame:
    """One row per ``(user_id, merchant_key)`` the user may see.

    A superuser sees every active merchant; any other user sees the active merchants they are
    a member of. Keys absent from ``merchants`` are not visible.
    """
    active = merchants.filter(F.col("is_active")).select("merchant_key")
    supers = users.filter(F.col("is_superuser")).select("user_id")
    via_super = supers.crossJoin(active)
    via_membership = (
        memberships.select("user_id", "merchant_key")
        .join(users.filter(~F.col("is_superuser")).select("user_id"), "user_id", "left_semi")
        .join(active, "merchant_key", "left_semi")
    )
    return via_super.unionByName(via_membership.select("user_id", "merchant_key")).distinct()


def _with_access(requests: DataFrame, users: DataFrame, memberships: DataFrame, merchants: DataFrame) -> DataFrame:
    """Requests with user and merchant facts attached and an ``_allowed`` flag.

    Evaluated by equi-joins on the request's own keys, so no user-by-merchant product is built.
    """
    member = memberships.select("user_id", "merchant_key").distinct().withColumn("_member", F.lit(True))
    r = (
        requests.join(users.select("user_id", F.col("is_superuser").alias("_super"),
                                   F.lit(True).alias("_known_user")), "user_id", "left")
        .join(merchants.select("merchant_key", F.col("is_active").alias("_active")), "merchant_key", "left")
        .join(member, ["user_id", "merchant_key"], "left")
    )
    allowed = (
        F.col("_known_user").isNotNull() & F.coalesce(F.col("_active"), F.lit(False))
        & (F.coalesce(F.col("_super"), F.lit(False)) | F.col("_member").isNotNull())
    )
    return r.withColumn("_allowed", allowed)


def entitled_request_audit(requests: DataFrame, users: DataFrame, memberships: DataFrame,
                           merchants: DataFrame) -> DataFrame:
    """Requests with a user who may not see the requested merchant, with the first reason."""
    r = _with_access(
        requests.filter(F.col("user_id").isNotNull()).select("request_id", "user_id", "merchant_key"),
        users, memberships, merchants,
    ).filter(~F.col("_allowed"))
    reason = (
        F.when(F.col("_known_user").isNull(), F.lit("unknown_user"))
        .when(F.col("_active").isNull(), F.lit("unknown_merchant"))
        .when(~F.col("_active"), F.lit("inactive_merchant"))
        .otherwise(F.lit("no_membership"))
    )
    return r.select("request_id", "user_id", "merchant_key", reason.alias("reason"))


def permitted_requests(requests: DataFrame, users: DataFrame, memberships: DataFrame,
                       merchants: DataFrame) -> DataFrame:
    """Requests made by the system (NULL user) or by a user entitled to the merchant."""
    checked = _with_access(requests, users, memberships, merchants)
    keep = F.col("user_id").isNull() | F.col("_allowed")
    return checked.filter(keep).select(*requests.columns)


def merchant_directory(users: DataFrame, memberships: DataFrame, merchants: DataFrame,
                       search: str = "", page: int = 1, size: int = 20) -> DataFrame:
    """One page of each user's visible merchants, by key, with position and per-user total.

    ``search`` matches the key or category id ignoring case (empty matches all); the page is
    raised to at least 1 and the size clamped to 1-100.
    """
    page = max(int(page), 1)
    size = min(max(int(size), 1), 100)
    first, last = (page - 1) * size + 1, page * size
    listed = merchants.filter(F.col("is_active")).select("merchant_key", "category_id", "category_title")
    if search:
        needle = search.lower()
        listed = listed.filter(
            F.lower(F.col("merchant_key")).contains(needle) | F.lower(F.col("category_id")).contains(needle)
        )
    # All superusers see the same page, so it is found once: sorted, cut and only then numbered.
    supers = users.filter(F.col("is_superuser")).select("user_id")
    everything = (
        listed.orderBy("merchant_key").limit(last)
        .withColumn("position", F.row_number().over(Window.orderBy("merchant_key")).cast("long"))
        .filter(F.col("position") >= first)
        .crossJoin(F.broadcast(listed.agg(F.count(F.lit(1)).alias("total"))))
    )
    via_super = supers.crossJoin(F.broadcast(everything))
    own = (
        memberships.select("user_id", "merchant_key").distinct()
        .join(users.filter(~F.col("is_superuser")).select("user_id"), "user_id", "left_semi")
        .join(listed, "merchant_key")
    )
    via_membership = (
        own.withColumn("position", F.row_number().over(Window.partitionBy("user_id").orderBy("merchant_key")).cast("long"))
        .withColumn("total", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
        .filter(F.col("position").between(first, last))
    )
    return via_super.unionByName(via_membership).select(
        "user_id", "merchant_key", "category_id", "category_title", "position", "total"
    )
