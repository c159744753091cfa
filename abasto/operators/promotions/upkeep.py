"""Back-office updates to promotions. Each operation is idempotent and only adds what is missing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    concat,
    expr,
    greatest,
    length,
    lit,
    lpad,
    sort_array,
    when,
)

from abasto.functions.times import day
from abasto.operators.changes import Revision
from abasto.operators.ordering import balanced_block_id, first_per_key, with_row_number
from abasto.operators.promotions.deals import FREE_GOODS
from abasto.operators.promotions.eligibility import GEOGRAPHY, SEGMENT
from abasto.sources.schemas import PROMOTION_KEY
from abasto.sources.scratch import materialize

_REQUESTED_TARGETS = f"""
    filter(
        array(struct(geo_node AS node_id, {GEOGRAPHY} AS kind), struct(segment_node AS node_id, {SEGMENT} AS kind)),
        t -> t.node_id IS NOT NULL)
"""
_PROMO_ID_DIGITS = 9


def extend(promotions: DataFrame, requests: DataFrame, new_end: date) -> Revision:
    """Extend the requested enabled promotions to ``new_end``, never shortening them. Reports old and new end dates."""
    requested = requests.select(*PROMOTION_KEY, lit(True).alias("is_listed")).distinct()
    should_extend = (
        col("is_listed") & (col("status") == 1) & (col("end_date") < day(new_end))
    ).eqNullSafe(True)
    flagged = promotions.join(requested, PROMOTION_KEY, "left").withColumns(
        {
            "changed": should_extend,
            "new_end": when(should_extend, day(new_end)).otherwise(col("end_date")),
        }
    )
    audit = flagged.filter("is_listed").selectExpr(
        *PROMOTION_KEY,
        "status",
        "start_date",
        "end_date AS old_end",
        "new_end",
        "changed",
    )
    return Revision(
        flagged.withColumn("end_date", col("new_end")).select(promotions.columns), audit
    )


def link_products(promotions: DataFrame, requests: DataFrame) -> Revision:
    """Add each requested ``sku`` to its promotion. Reports all links, both existing and new."""
    requested_skus = requests.groupBy(*PROMOTION_KEY).agg(
        sort_array(collect_set("sku")).alias("wanted")
    )
    with_added_skus = promotions.join(requested_skus, PROMOTION_KEY, "left").withColumn(
        "added", expr("array_except(coalesce(wanted, array()), skus)")
    )
    links = with_added_skus.selectExpr(
        *PROMOTION_KEY,
        "size(array_distinct(skus)) AS n_stored",
        "posexplode(concat(array_distinct(skus), added)) AS (place, sku)",
    ).selectExpr("promo_id", "sku", "tenant", "place >= n_stored AS is_new")
    return Revision(
        with_added_skus.withColumn("skus", concat("skus", "added")).select(
            promotions.columns
        ),
        links,
    )


def ensure_assignments(promotions: DataFrame, requests: DataFrame) -> Revision:
    """Upsert the requested ``geo_node`` and ``segment_node`` into each promotion's first assignment.

    Creates an assignment if the promotion has none. Reports all targets of those assignments after the update.
    """
    requested_targets = (
        requests.selectExpr("*", f"explode_outer({_REQUESTED_TARGETS}) AS target")
        .groupBy(*PROMOTION_KEY)
        .agg(
            F.min("call_id").alias("call_id"),
            sort_array(collect_set("target")).alias("wanted"),
        )
    )
    first_assignments = promotions.selectExpr(
        *PROMOTION_KEY,
        "array_min(assignments).assignment_id AS stored_assignment_id",
        "array_distinct(coalesce(array_min(assignments).targets, array())) AS stored",
    )
    upserts = first_assignments.join(requested_targets, PROMOTION_KEY).withColumn(
        "added", array_except("wanted", "stored")
    )
    upserts = materialize(upserts, "assignment-plan")

    targets = upserts.selectExpr(
        "*", "posexplode(concat(stored, added)) AS (place, target)"
    ).selectExpr(
        "promo_id",
        "target.node_id",
        "target.kind",
        "stored_assignment_id",
        "place >= size(stored) AS is_new",
    )
    new_ids = _number_by_call_order(
        upserts.filter("stored_assignment_id IS NULL")
    ).select(
        "promo_id",
        (
            _max_id_subquery(promotions, "array_max(assignments.assignment_id)")
            + col("serial")
        ).alias("new_id"),
    )
    assignments = expr("""
        CASE WHEN new_id IS NOT NULL THEN array(struct(new_id AS assignment_id, 1 AS status, added AS targets))
             ELSE transform(assignments, a -> IF(
                 a.assignment_id = stored_assignment_id,
                 struct(a.assignment_id, a.status, concat(a.targets, added) AS targets),
                 a))
        END
    """)
    changes = upserts.select("promo_id", "stored_assignment_id", "added").join(
        new_ids, "promo_id", "left"
    )
    updated = promotions.join(changes, "promo_id", "left").withColumn(
        "assignments", assignments
    )
    return Revision(updated.select(promotions.columns), targets)


def create(
    promotions: DataFrame, definitions: DataFrame, start: date, end: date
) -> Revision:
    """Create promotions with one product, tier, benefit and assignment from flat definitions. Reports the new ones.

    Definitions are deduplicated by tenant and name, keeping the first. Names the tenant already uses are skipped.
    """
    name_key = ["name", "tenant"]
    deduped = first_per_key(
        definitions.dropna(subset=[*name_key, "sku"]), name_key, ["call_id"]
    )
    new_definitions = materialize(
        deduped.join(promotions.select(*name_key).distinct(), name_key, "left_anti"),
        "new-promotions",
    )

    row_number = col("serial")
    numeric_id = (
        r"try_cast(regexp_extract(promo_id, '\\A[0-9]{1,30}\\z', 0) AS decimal(30,0))"
    )
    unpadded_id = (_max_id_subquery(promotions, numeric_id) + row_number).cast("string")
    created = _number_by_call_order(new_definitions).select(
        "tenant",
        "name",
        "call_id",
        lpad(
            unpadded_id, greatest(length(unpadded_id), lit(_PROMO_ID_DIGITS)), "0"
        ).alias("promo_id"),
        (
            _max_id_subquery(
                promotions, "array_max(concat(tiers.tier_id, benefits.tier_id))"
            )
            + row_number
        ).alias("tier_id"),
        (
            _max_id_subquery(promotions, "array_max(assignments.assignment_id)")
            + row_number
        ).alias("assignment_id"),
        day(start).alias("start_date"),
        day(end).alias("end_date"),
        lit(1).alias("status"),
        "sku",
        "min_value",
        "max_value",
        "per_each",
        "kind",
        "pct",
        "free_qty",
        expr(f"IF(kind = {FREE_GOODS}, sku, NULL) AS bonus_sku"),
        "geo_node",
        "segment_node",
    )
    created = materialize(created, "created-promotions")
    new_promotions = created.selectExpr(
        *PROMOTION_KEY,
        "name",
        "start_date",
        "end_date",
        "status",
        "name AS description",
        "array(sku) AS skus",
        "array(struct(tier_id, min_value, max_value, per_each, false AS is_monetary)) AS tiers",
        "array(struct(tier_id, kind, pct, bonus_sku, free_qty)) AS benefits",
        f"array(struct(assignment_id, 1 AS status, {_REQUESTED_TARGETS} AS targets)) AS assignments",
    )
    return Revision(
        promotions.unionByName(new_promotions, allowMissingColumns=True), created
    )


def _number_by_call_order(df: DataFrame) -> DataFrame:
    return with_row_number(
        df, [], balanced_block_id(df, [], "call_id"), ["call_id"], "serial"
    )


def _max_id_subquery(promotions: DataFrame, id_expr: str) -> Column:
    """Return a scalar subquery for the highest existing ID, or 0 if there is none."""
    return promotions.selectExpr(f"coalesce(max({id_expr}), 0)").scalar()
