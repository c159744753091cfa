"""Build the promotion label that a customer sees under a product.

Each promotion's label items are rendered once. Building a label then only merges the items of the few promotions
displayed for that customer and product.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    format_string,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from abasto.functions.money import plain_text, whole_text
from abasto.operators.joins import (
    repartition_before_explode,
    is_broadcastable,
    split_by_membership,
    skew_join,
)
from abasto.operators.ordering import sort_aggregate, first_per_key
from abasto.operators.promotions.deals import FREE_GOODS, PERCENT_OFF
from abasto.operators.promotions.eligibility import PromotionBook, get_displayable_pairs
from abasto.sources.schemas import CUSTOMER_KEY, PRODUCT_KEY
from abasto.sources.scratch import materialize

LABEL_KEY = ["customer_id", "sku", "tenant"]

# Approximate maximum customers per task. Large cohorts are salted into buckets well below that size.
MEMBERS_PER_TASK = 8192
MEMBERS_PER_PART = 512

# Discount texts are prefixed with a sort key (highest percent first) because strings merge faster than structs.
_RANK_DIGITS = 9
_RANK = f"lpad(bigint((100000 - pct) * 10000), {_RANK_DIGITS}, '0')"


@dataclass(frozen=True)
class LabelStyle:
    """Label text templates. Detailed labels have one line per item, exact percents and a range on every item."""

    detailed: bool
    discounts_heading: str = "Descuentos:"
    bonus_heading: str = "Bonus:"
    closed_range: str = " (%s-%s u)"
    open_range: str = " (%s o mas u)"
    free_goods: str = "por cada %s lleva %s gratis"
    free_product: str = " de "


DETAILED = LabelStyle(detailed=True)
COMPACT = LabelStyle(detailed=False)


def with_tier_ranges(promotions: DataFrame) -> DataFrame:
    """Add the columns that summarize a promotion's tiers for its label.

    ``lo`` and ``hi`` are the overall bounds of the quantity tiers, with a null upper bound treated as 0. ``per_each``
    is the free-goods step of the lowest tier that has one.
    """
    quantity_tiers = "filter(tiers, t -> NOT t.is_monetary <=> true)"
    free_goods_steps = "transform(filter(tiers, t -> t.per_each > 0), t -> struct(t.min_value, t.tier_id, t.per_each))"
    return promotions.selectExpr(
        "*",
        f"array_min({quantity_tiers}.min_value) AS lo",
        f"array_max(transform({quantity_tiers}, t -> coalesce(t.max_value, 0))) AS hi",
        f"array_min({free_goods_steps}).per_each AS per_each",
    )


class Labeller:
    """Builds labels in a given style for the promotions in a :class:`PromotionBook`."""

    def __init__(self, book: PromotionBook, products: DataFrame, style: LabelStyle):
        items = _render_label_items(book.promotions, products, style)
        self._book = replace(book, promotions=book.promotions.join(items, "promo_id"))
        self._style = style

    def prepared(self) -> "Labeller":
        """Return a copy with the promotion texts and customer hierarchy paths materialized for reuse."""
        labeller, book = copy(self), self._book
        labeller._book = PromotionBook(
            materialize(book.promotions, "texts"),
            materialize(book.audiences, "audiences"),
        )
        return labeller

    def for_customers(self, predicate: Column) -> "Labeller":
        """Return a copy restricted to the customers that match a predicate on ``customer_id``."""
        labeller = copy(self)
        labeller._book = replace(
            self._book, audiences=self._book.audiences.filter(predicate)
        )
        return labeller

    def all_labels(self) -> DataFrame:
        """Return the ``label`` of every customer and product pair that has one.

        Customers who see the same promotions form a cohort (``circle``), and large cohorts are salted into buckets
        (``part``). Labels are built for one representative per bucket and joined to the other members within the same
        partition, so labels are never shuffled.
        """
        book = self._book
        bucket_keys = ["circle", "part", "tenant"]
        members = materialize(_assign_cohorts(book), "promotion-circles")
        n_tasks = members.count() // MEMBERS_PER_TASK + 1
        members = _salt_large_cohorts(members)
        representatives = members.groupBy(*bucket_keys).agg(
            F.min("customer_id").alias("customer_id")
        )
        labels = self._merged(
            self._shown(representatives, bucket_keys, n_tasks, "discounts", "bonuses"),
            ["sku", *bucket_keys],
        )
        # Each partition has few members, so use a shuffle hash join to avoid sorting the labels.
        return labels.join(members.hint("shuffle_hash"), bucket_keys).select(
            "tenant", "customer_id", "sku", "label"
        )

    def labelled_skus(self, customers: DataFrame) -> DataFrame:
        """Repeat each row of ``customers`` with arrays of the ``skus`` labelled for it. The arrays may overlap."""
        return self._book.displayable(self._book.locate(customers), "skus").select(
            *customers.columns, "skus"
        )

    def labels_per(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return a ``labels`` map, keyed by a ``LABEL_KEY`` struct, for each small group of rows, such as a page."""
        rows = rows.select(*keys, *LABEL_KEY)
        labels = self._merged(self._items_of(rows).repartition(*keys), rows.columns)
        entries = collect_list(struct(struct(*LABEL_KEY), "label"))
        return labels.groupBy(*keys).agg(map_from_entries(entries).alias("labels"))

    def with_label(self, rows: DataFrame) -> DataFrame:
        """Add ``promo_label`` for each row's customer and product, or null if there is none.

        For large inputs, almost all rows without a label bypass the full-row shuffle.
        """
        rows = materialize(rows, "rows-to-label")
        items = self._items_of(rows.select(*LABEL_KEY).distinct()).repartition(
            *LABEL_KEY
        )
        labels = self._merged(items, LABEL_KEY).withColumnRenamed(
            "label", "promo_label"
        )
        if is_broadcastable(rows):
            return skew_join(rows, labels, LABEL_KEY, "left")
        labels = materialize(labels, "labels")
        candidates, unmatched = split_by_membership(rows, labels, LABEL_KEY)
        # Force a sort-merge join: labels are dictionary-encoded on disk, so Spark underestimates their broadcast size.
        labelled = skew_join(candidates, labels.hint("merge"), LABEL_KEY, "left")
        return labelled.unionByName(unmatched, allowMissingColumns=True)

    def _items_of(self, rows: DataFrame) -> DataFrame:
        """Join each row to the label items of every promotion displayed for its customer and product."""
        book = self._book
        return book.displayable(
            book.locate(book.with_sieve(rows)), "discounts", "bonuses", by_sku=True
        )

    def _shown(
        self, customers: DataFrame, keys: Sequence[str], n_tasks: int, *extra_cols: str
    ) -> DataFrame:
        """Return ``keys``, ``sku`` and ``extra_cols`` for each displayed promotion and matching target.

        The result has at least ``n_tasks`` partitions. Each customer sees few promotions, so rows are repartitioned by
        ``keys`` before their SKUs are exploded.
        """
        book = self._book
        matched = book.displayable(book.locate(customers), "skus", *extra_cols).select(
            *keys, "skus", *extra_cols
        )
        return repartition_before_explode(matched, keys, n_tasks).select(
            *keys, explode("skus").alias("sku"), *extra_cols
        )

    def _merged(self, items: DataFrame, keys: Sequence[str]) -> DataFrame:
        style = self._style
        heading_sep, item_sep = ("\n", "\n") if style.detailed else (" ", ", ")

        def merge_items(col_name: str) -> Column:
            return sort_array(array_distinct(flatten(collect_set(col_name)))).alias(
                col_name
            )

        def format_section(heading: str, col_name: str, texts: Column) -> Column:
            return when(
                size(col_name) > 0,
                concat(lit(heading + heading_sep), array_join(texts, item_sep)),
            )

        discounts = expr(
            f"transform(discounts, item -> substring(item, {_RANK_DIGITS + 1}))"
        )
        label = concat_ws(
            "\n",
            format_section(style.discounts_heading, "discounts", discounts),
            format_section(style.bonus_heading, "bonuses", col("bonuses")),
        )
        return sort_aggregate(
            items, keys, merge_items("discounts"), merge_items("bonuses")
        ).select(*keys, label.alias("label"))


def _assign_cohorts(book: PromotionBook) -> DataFrame:
    """Assign each customer who sees a promotion a cohort ID (``circle``): a 128-bit hash of the promotions they see.

    Promotions with the same targets are displayed to the same customers, so they are deduplicated to the first one.
    A ``promo_id`` with multiple rows is never deduplicated against other IDs.
    """
    dedup_cols = {
        "nodes": expr(
            "array_sort(array_distinct(flatten(assignments.targets).node_id))"
        ),
        "repeated_id": expr(
            "IF(count(*) OVER (PARTITION BY promo_id) > 1, promo_id, NULL)"
        ),
    }
    deduped = first_per_key(
        book.promotions.withColumns(dedup_cols),
        [*dedup_cols, "territory", *CUSTOMER_KEY],
        ["promo_id"],
    )
    # collect_set ignores duplicates, so Spark skips the shuffle that would make the pairs distinct.
    promo_ids = sort_array(collect_set("promo_id")).alias("shown")
    customers = sort_aggregate(
        get_displayable_pairs(replace(book, promotions=deduped)),
        CUSTOMER_KEY,
        promo_ids,
    )
    return customers.selectExpr(
        *CUSTOMER_KEY, "struct(xxhash64(1, shown), xxhash64(2, shown)) AS circle"
    )


def _salt_large_cohorts(members: DataFrame) -> DataFrame:
    """Add a salt bucket (``part``) to each member. Only cohorts larger than ``MEMBERS_PER_PART`` are split."""
    cohort_keys = ["circle", "tenant"]
    large_cohorts = (
        members.groupBy(*cohort_keys)
        .agg(ceil(count("*") / MEMBERS_PER_PART).alias("n_parts"))
        .filter("n_parts > 1")
    )
    with_bucket_counts = skew_join(
        members, materialize(large_cohorts, "large-circles"), cohort_keys, "left"
    )
    return with_bucket_counts.selectExpr(
        *members.columns, "pmod(xxhash64(customer_id), coalesce(n_parts, 1)) AS part"
    )


def _render_label_items(
    promotions: DataFrame, products: DataFrame, style: LabelStyle
) -> DataFrame:
    """Render the ``discounts`` and ``bonuses`` texts for each promotion that has any."""
    lo, pct = col("lo"), col("pct")
    range_text = format_string(
        style.closed_range, whole_text(lo), whole_text(col("hi"))
    )
    if style.detailed:
        # An upper bound of five or more nines is a sentinel for "no limit".
        is_unbounded = plain_text(col("hi")).rlike(r"\A9{5,}\z")
        range_text = when(
            is_unbounded, format_string(style.open_range, whole_text(lo))
        ).otherwise(range_text)
    range_text = when(lo.isNotNull(), range_text)

    offer_text = format_string(
        style.free_goods, whole_text(col("per_each")), "free_qty"
    )
    product_text = concat(lit(style.free_product), trim("name"))
    if style.detailed:
        discount = concat(plain_text(pct), lit("%"), range_text)
        bonus = concat_ws("", offer_text, product_text, range_text)
    else:
        discount = concat_ws("", whole_text(pct), lit("%"), range_text)
        bonus = concat_ws("", offer_text, product_text)

    benefits = with_tier_ranges(promotions).select(
        "promo_id", "tenant", "lo", "hi", "per_each", inline("benefits")
    )
    text = when(expr(f"kind = {PERCENT_OFF} AND pct > 0"), discount).when(
        expr(f"kind = {FREE_GOODS} AND free_qty > 0 AND per_each IS NOT NULL"), bonus
    )
    return (
        skew_join(
            benefits.withColumnRenamed("bonus_sku", "sku"),
            products.select(*PRODUCT_KEY, "name"),
            PRODUCT_KEY,
            "left",
        )
        .withColumn("text", text)
        .filter("text IS NOT NULL")
        .groupBy("promo_id")
        .agg(
            expr(
                f"collect_set(IF(kind = {PERCENT_OFF}, {_RANK} || text, NULL)) AS discounts"
            ),
            expr(f"collect_set(IF(kind = {FREE_GOODS}, text, NULL)) AS bonuses"),
        )
    )
