"""Row-level access filters over the sales fact.

Grants are ``(email, region, role, store_id)`` rows. Emails match after
trimming and lower-casing. A regional manager sees the stores of their one
region (several distinct regions is a conflict; region ``ALL`` names no
store); a store manager sees their granted stores that exist; an executive
sees every store. Anyone else sees nothing. Filters are semi-joins applied to
the fact before any measure is computed, so measures never see hidden rows.

These are row filters for reporting; they do not protect the underlying files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.session import reuse

REGIONAL_MANAGER = "RegionalManager"
STORE_MANAGER = "StoreManager"
EXECUTIVE = "Executive"


class AccessConflict(ValueError):
    """A user's grants name more than one region for the regional-manager role."""


def normal_email(c: Column) -> Column:
    return F.lower(F.trim(c))


def user_grants(grants: DataFrame, user: str) -> DataFrame:
    return grants.where(normal_email(F.col("email")) == user.strip().lower())


def regional_manager_region(grants: DataFrame, user: str) -> str | None:
    """The user's one regional-manager region; None when they have none.

    Raises ``AccessConflict`` when the grants name several regions.
    """
    regions = [
        r[0]
        for r in user_grants(grants, user)
        .where(F.col("role") == REGIONAL_MANAGER)
        .select("region")
        .distinct()
        .limit(2)
        .collect()
    ]
    if len(regions) > 1:
        raise AccessConflict(f"{user} has regional-manager grants for several regions")
    return regions[0] if regions else None


def regional_manager_rows(sales: DataFrame, stores: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """Sales rows of stores in the user's regional-manager region."""
    region = regional_manager_region(grants, user)
    if region is None:
        return sales.where(F.lit(False))
    allowed = stores.where(F.col("region") == region).select("store_id")
    return sales.join(allowed, "store_id", "left_semi").select(*sales.columns)


def store_manager_rows(sales: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """Sales rows of the stores the user manages."""
    allowed = (
        user_grants(grants, user)
        .where((F.col("role") == STORE_MANAGER) & F.col("store_id").isNotNull())
        .select("store_id")
        .distinct()
    )
    return sales.join(allowed, "store_id", "left_semi").select(*sales.columns)


def is_executive(grants: DataFrame, user: str) -> bool:
    return not user_grants(grants, user).where(F.col("role") == EXECUTIVE).isEmpty()


def executive_rows(sales: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """Every sales row for an executive, none for anyone else."""
    return sales if is_executive(grants, user) else sales.where(F.lit(False))


def user_roles(grants: DataFrame) -> DataFrame:
    """Per normalised email: sorted distinct roles, RM region count, executive flag."""
    g = grants.withColumn("email", normal_email(F.col("email")))
    return g.groupBy("email").agg(
        F.array_join(F.array_sort(F.collect_set("role")), ",").alias("roles"),
        F.countDistinct(F.when(F.col("role") == REGIONAL_MANAGER, F.col("region"))).alias("rm_regions"),
        F.max(F.col("role") == EXECUTIVE).alias("is_executive"),
    )


def scoped_store_grants(grants: DataFrame, stores: DataFrame) -> DataFrame:
    """``(email, store_id)`` for store-scoped access (regional and store
    managers) to stores that exist; executives are handled separately because
    they see every store."""
    g = grants.withColumn("email", normal_email(F.col("email")))
    roles = user_roles(grants)
    rm = (
        g.where(F.col("role") == REGIONAL_MANAGER)
        .join(roles.where(F.col("rm_regions") == 1).select("email"), "email", "left_semi")
        .select("email", "region")
        .distinct()
        .join(stores.select("region", "store_id"), "region")
        .select("email", "store_id")
    )
    sm = (
        g.where((F.col("role") == STORE_MANAGER) & F.col("store_id").isNotNull())
        .select("email", "store_id")
        .join(stores.select("store_id"), "store_id", "left_semi")
    )
    return rm.unionByName(sm).distinct()


def visible_stores(grants: DataFrame, stores: DataFrame, user: str) -> DataFrame:
    """Store ids one user may see: all stores for an executive, else the union of
    their scoped grants. Regional grants that name several regions give no store;
    stores from the user's other roles stay visible."""
    email = user.strip().lower()
    roles = user_roles(grants).where(F.col("email") == email).first()
    if roles is None:
        return stores.select("store_id").where(F.lit(False))
    if roles["is_executive"]:
        return stores.select("store_id").distinct()
    return scoped_store_grants(grants, stores).where(F.col("email") == email).select("store_id")


def visibility_audit(sales: DataFrame, stores: DataFrame, grants: DataFrame) -> DataFrame:
    """Per granted email: roles, number of visible stores, their revenue and a status."""
    roles = user_roles(grants)
    store_revenue = sales.groupBy("store_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue")
    )
    known = stores.select("store_id").distinct()
    per_store = reuse(known.join(store_revenue, "store_id", "left"))
    scoped = (
        scoped_store_grants(grants, stores)
        .join(per_store, "store_id")
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    )
    all_count = known.select(F.count(F.lit(1))).scalar()
    all_revenue = per_store.select(F.sum("revenue")).scalar()
    out = roles.join(scoped, "email", "left")
    executive = F.coalesce(F.col("is_executive"), F.lit(False))
    visible = F.when(executive, all_count).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("long")
    revenue = F.when(executive, all_revenue).otherwise(F.col("rev")).cast("decimal(38,2)")
    status = (
        F.when(F.col("rm_regions") > 1, "CONFLICT").when(visible == 0, "NO_ACCESS").otherwise("OK")
    )
    return out.select(
        "email",
        "roles",
        visible.alias("visible_stores"),
        revenue.alias("visible_revenue"),
        status.alias("status"),
    )
