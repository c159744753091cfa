"""Match customers to the promotions they are eligible for or can see.

Matching avoids a cross join of customers and promotions. Each customer has a few match keys (``handle``): their own
ID and the nodes on their hierarchy paths. Each promotion is exploded by the match keys it targets, and one equi-join
finds the pairs. For product-level lookups the SKU is added to the join key, so a product in thousands of promotions
only joins to those that target the customer. A 64-bit Bloom-style bitmask per product (``sieve``) rules out match
keys that cannot match, so most of a customer's keys are filtered out before the shuffle.

There are two matching rules. Pricing requires a geography match and, if the assignment lists segments, a segment
match as well. Search displays a promotion on any match, so a customer may see one that never applies to their cart.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, bit_or, col, explode, expr, isnotnull

from abasto.functions.times import day
from abasto.operators.joins import skew_join, exploded_join
from abasto.operators.promotions.hierarchy import ancestor_paths
from abasto.sources.schemas import CUSTOMER_KEY, PRODUCT_KEY
from abasto.sources.scratch import materialize
from abasto.sources.tables import Tables

# Assignment target types.
GEOGRAPHY = 7
SEGMENT = 13

# One rule per way a promotion can apply: the match keys to join on and the segments required after the join.
_PRICING_RULES = f"""
    CASE
        WHEN customer_id IS NULL THEN transform(assignments, a -> struct(
            array_distinct(a.targets.node_id) AS handles,
            filter(a.targets, t -> t.kind = {SEGMENT} AND t.node_id IS NOT NULL).node_id AS segments))
        WHEN size(assignments) > 0 THEN array(struct(array(customer_id) AS handles, array() AS segments))
    END AS rules
"""
_DISPLAY_RULES = """
    array(struct(
        IF(customer_id IS NULL, array_distinct(flatten(assignments.targets).node_id), array(customer_id)) AS handles,
        CAST(array() AS array<string>) AS segments)) AS rules
"""
# shiftleft uses only the low six bits of the shift amount, so the hash needs no modulo.
_HANDLE_BITMASK_EXPR = "shiftleft(1L, hash(handle))"
_PREFILTER_MASK_EXPR = f"""
    aggregate(
        IF(customer_id IS NULL, flatten(array_compact(assignments.targets)).node_id, array(customer_id)),
        0L, (bits, handle) -> bits | {_HANDLE_BITMASK_EXPR}) AS sieve
"""


def filter_active_promotions(promotions: DataFrame, as_of: date) -> DataFrame:
    """Return enabled promotions whose date range includes ``as_of``. Start and end dates are inclusive."""
    return promotions.filter(
        (col("status") == 1) & day(as_of).between(col("start_date"), col("end_date"))
    )


def audiences(customers: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each customer's ``territory``, ``geo_path`` and ``segment_path``. Inactive customers get empty paths."""
    paths = materialize(ancestor_paths(nodes), "ancestor-paths")
    return (
        customers.join(
            paths.toDF("geo_node", "tenant", "geo_path"), ["geo_node", "tenant"], "left"
        )
        .join(
            paths.toDF("segment_node", "tenant", "segment_path"),
            ["segment_node", "tenant"],
            "left",
        )
        .selectExpr(
            *CUSTOMER_KEY,
            "territory",
            "coalesce(IF(active = 'S', geo_path, NULL), array()) AS geo_path",
            "coalesce(IF(active = 'S', segment_path, NULL), array()) AS segment_path",
        )
    )


@dataclass(frozen=True)
class PromotionBook:
    """The promotions active on a given date and the customers to match them against."""

    promotions: DataFrame
    audiences: DataFrame

    @classmethod
    def on(cls, tables: Tables, as_of: date) -> "PromotionBook":
        return cls(
            filter_active_promotions(tables["promotions"], as_of),
            audiences(tables["customer_master"], tables["hierarchy_nodes"]),
        )

    def with_sieve(self, df: DataFrame) -> DataFrame:
        """Keep rows whose ``sku`` is in a promotion and add the ``sieve`` bitmask that prefilters ``by_sku`` joins."""
        sku_masks = self.promotions.selectExpr(
            "tenant", "skus", _PREFILTER_MASK_EXPR
        ).withColumn("sku", explode("skus"))
        return skew_join(
            df,
            sku_masks.groupBy(*PRODUCT_KEY).agg(bit_or("sieve").alias("sieve")),
            PRODUCT_KEY,
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the customer's territory and hierarchy paths to each row. Rows with unknown customers are dropped."""
        return skew_join(df, self.audiences, CUSTOMER_KEY)

    def eligible(
        self, located_df: DataFrame, *extra_cols: str | Column, by_sku: bool = False
    ) -> DataFrame:
        """Join the output of :meth:`locate` to promotions eligible for pricing, adding ``promo_id`` and ``extra_cols``.

        With ``by_sku``, the promotion must also include the row's ``sku``. A pair appears once per matching target.
        """
        return self._reach(located_df, "geo_path", _PRICING_RULES, extra_cols, by_sku)

    def displayable(
        self, located_df: DataFrame, *extra_cols: str | Column, by_sku: bool = False
    ) -> DataFrame:
        """Like :meth:`eligible`, but with the looser matching rule used by search."""
        return self._reach(
            located_df,
            "concat(geo_path, segment_path)",
            _DISPLAY_RULES,
            extra_cols,
            by_sku,
        )

    def _reach(
        self,
        located_df: DataFrame,
        nodes_expr: str,
        rules_expr: str,
        extra_cols: tuple,
        by_sku: bool,
    ) -> DataFrame:
        join_keys = ["handle", "is_named", "tenant"]
        promo_targets = (
            self.promotions.select(
                "promo_id",
                "tenant",
                isnotnull("customer_id").alias("is_named"),
                col("territory").alias("only_in"),
                array_distinct("skus").alias("covers"),
                expr(rules_expr),
                *extra_cols,
            )
            .selectExpr("*", "inline(rules)")
            .withColumn("handle", explode("handles"))
        )
        if by_sku:
            promo_targets = promo_targets.withColumn("sku", explode("covers"))
            join_keys.append("sku")
        # The customer ID is at position 0. ``is_named`` prevents a false match with a node that has the same ID.
        candidates = located_df.selectExpr(
            "*",
            f"posexplode(concat(array(customer_id), {nodes_expr})) AS (place, handle)",
        )
        candidates = candidates.withColumn("is_named", expr("place = 0"))
        if by_sku and "sieve" in located_df.columns:
            candidates = candidates.filter(
                f"(sieve & {_HANDLE_BITMASK_EXPR}) != 0"
            ).drop("sieve")
        return (
            exploded_join(
                candidates, promo_targets.drop("covers", "rules", "handles"), join_keys
            )
            .filter("only_in IS NULL OR only_in = territory")
            .filter("size(segments) = 0 OR arrays_overlap(segments, segment_path)")
            .drop(
                "handle",
                "is_named",
                "place",
                "only_in",
                "segments",
                "territory",
                "geo_path",
                "segment_path",
            )
        )


def get_eligible_pairs(book: PromotionBook) -> DataFrame:
    return (
        book.eligible(book.audiences)
        .select("tenant", "customer_id", "promo_id")
        .distinct()
    )


def get_displayable_pairs(book: PromotionBook) -> DataFrame:
    return (
        book.displayable(book.audiences)
        .select("tenant", "customer_id", "promo_id")
        .distinct()
    )
