"""Cart state tables and status definitions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from abasto.functions.money import exceeds_money_limit, to_money, zero_if_null, total
from abasto.operators.joins import skew_join
from abasto.operators.ordering import first_per_key
from abasto.sources.schemas import CUSTOMER_KEY
from abasto.sources.scratch import materialize, run_concurrently
from abasto.sources.store import TableChange, Upsert, Version
from abasto.sources.tables import Tables

ACTIVE = "ACTIVE"
LINK_SENT = "LINK_SENT"
CANCELLED = "CANCELLED"
# Pending carts remain editable by the customer. A cart cannot be cancelled once its checkout link has been sent.
PENDING_STATUSES = (ACTIVE, LINK_SENT)
CANCELLABLE_STATUSES = (ACTIVE, "READY")
UNFINISHED_STATUSES = (*PENDING_STATUSES, "READY")

CART_TABLES = ("carts", "cart_lines", "cart_discounts", "cart_overflows")

# Maps each header amount column to the line amount column it sums.
HEADER_TO_LINE_AMOUNTS = {
    "subtotal": "line_subtotal",
    "discounts_total": "line_discounts",
    "total": "line_total",
}


@dataclass(frozen=True)
class CartState:
    carts: DataFrame
    lines: DataFrame
    discounts: DataFrame
    overflows: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "CartState":
        return cls(*(tables[name] for name in CART_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        return dict(
            zip(CART_TABLES, (self.carts, self.lines, self.discounts, self.overflows))
        )

    def materialized(self) -> "CartState":
        tasks = (partial(materialize, df, name) for name, df in self.tables().items())
        return CartState(*run_concurrently(self.carts.sparkSession, *tasks))

    def without(self, carts: DataFrame) -> "CartState":
        return CartState(
            *(
                skew_join(table, carts, ["cart_id"], "left_anti")
                for table in self.tables().values()
            )
        )


def restrict_cart_changes(
    changes: Mapping[str, TableChange],
    affected_carts: DataFrame,
    latest_version: Version,
    cluster_by: str | None = None,
) -> dict[str, TableChange]:
    """Convert cart table changes to upserts, limited to ``affected_carts`` for tables already in ``latest_version``."""
    cart_tables = {name: df for name, df in changes.items() if name in CART_TABLES}
    if any(name in latest_version for name in cart_tables):
        affected_carts = materialize(
            affected_carts.select("cart_id").dropna().distinct(), "touched-carts"
        )

    def build_upsert(name: str, df: DataFrame) -> Upsert:
        df = (
            skew_join(df, affected_carts, ["cart_id"], "left_semi")
            if name in latest_version
            else df
        )
        return Upsert(df, ["cart_id"], affected_carts, cluster_by)

    return {
        **changes,
        **{name: build_upsert(name, df) for name, df in cart_tables.items()},
    }


def is_pending() -> Column:
    return col("status").isin(*PENDING_STATUSES)


def is_unexpired(now: Column) -> Column:
    return col("expires_at").isNull() | (col("expires_at") > now)


def newest_first_order() -> list:
    return [desc("created_at"), "cart_id"]


def get_latest_cart_per_customer(carts: DataFrame) -> DataFrame:
    return first_per_key(
        carts.filter("customer_id != ''"), CUSTOMER_KEY, newest_first_order()
    )


def with_line_count(carts: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("cart_id").agg(count("*").alias("n_lines"))
    return carts.join(counts, "cart_id", "left").fillna({"n_lines": 0})


def with_line_sums(
    carts: DataFrame, lines: DataFrame, **aggregates: Column
) -> DataFrame:
    """Replace the header amounts with the sums of ``lines`` and add any ``aggregates``; all are 0 for an empty cart."""
    aggregates = {
        header_col: total(line_col)
        for header_col, line_col in HEADER_TO_LINE_AMOUNTS.items()
    } | aggregates
    line_sums = lines.groupBy("cart_id").agg(
        *(value.alias(f"_{name}") for name, value in aggregates.items())
    )
    joined = carts.join(line_sums, "cart_id", "left").withColumns(
        {name: zero_if_null(f"_{name}") for name in aggregates}
    )
    return joined.drop(*(f"_{name}" for name in aggregates))


def recompute_cart_totals(carts: DataFrame, lines: DataFrame, now: Column) -> DataFrame:
    """Recompute the header amounts from ``lines``, cast them to the storage type and set ``updated_at``."""
    money_columns = {name: to_money(col(name)) for name in HEADER_TO_LINE_AMOUNTS}
    return with_line_sums(carts, lines).withColumns(
        {**money_columns, "updated_at": now}
    )


def find_total_overflows(lines: DataFrame) -> DataFrame:
    """Return a ``cart_overflows`` row for each cart with a sum that overflows its header column and is stored as null."""
    overflow_flags = lines.groupBy("cart_id").agg(
        exceeds_money_limit(*map(F.sum, HEADER_TO_LINE_AMOUNTS.values())).alias(
            "overflows"
        )
    )
    return overflow_flags.filter("overflows").selectExpr(
        "cart_id", "bigint(NULL) AS line_id", "'total_too_large' AS reason"
    )
