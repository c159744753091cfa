"""Back-office jobs that load prices, set up promotions, migrate settings and publish snapshots.

Each job publishes the updated table together with its report. The jobs are idempotent: they only add what is
missing, so rerunning one on its own output changes nothing.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from abasto.functions.times import to_timestamp_ntz
from abasto.operators.carts.repricing import settle, with_deals
from abasto.operators.carts.state import CartState, is_pending, is_unexpired
from abasto.operators.catalog import upkeep as catalog
from abasto.operators.changes import Revision
from abasto.operators.chat.capabilities import (
    MEDIA_CAPABILITIES,
    MIGRATION_USER,
    make_editable,
)
from abasto.operators.joins import skew_join
from abasto.operators.promotions import releases
from abasto.operators.promotions import upkeep as promotions
from abasto.operators.promotions.eligibility import (
    PromotionBook,
    filter_active_promotions,
)
from abasto.plans.update import JobRun, updating
from abasto.settings import AS_OF, DEFAULT_LIST
from abasto.sources import relational
from abasto.sources.flags import normalise_flags
from abasto.sources.schemas import CART_KEY
from abasto.sources.scratch import materialize, new_scratch_path
from abasto.sources.store import Replace, VersionedStore, Version
from abasto.sources.tables import Source, Tables

YEAR_START = date(AS_OF.year, 1, 1)
YEAR_END = date(AS_OF.year, 12, 31)

# Maps each snapshot table to its active-flag column, or None if it has none.
SNAPSHOT_TABLES = {
    "companies": None,
    "customer_master": "active",
    "hierarchy_nodes": "status",
    "products": "active",
    "inventory": None,
    "promotions": "status",
    "invoices": None,
    "invoice_lines": None,
    "carts": None,
    "cart_lines": None,
}


def insert_missing_prices(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Insert the supplied prices for products with no price on that list. Returns all prices after the update."""
    with updating(spark, source, "insert_missing_prices", output, calls) as update:
        requests = update.tables.calls("add_price", "sku", "list_id", "unit_price")
        return _publish(
            update,
            "products",
            catalog.insert_missing_prices(update.tables["products"], requests),
            "prices",
        )


def backfill_prices(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    source_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Backfill a portfolio's missing prices on a price list from ``source_list``. Returns the added prices."""
    with updating(spark, source, "backfill_prices", output, calls) as update:
        requests = update.tables.calls("backfill_prices", "list_id", "setup.profile_id")
        revision = catalog.backfill_prices(
            update.tables["products"], requests, source_list
        )
        return _publish(update, "products", revision, "backfilled_prices")


def enable_products(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    source_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Make products visible to a customer group by copying their prices and adding them to the portfolio."""
    with updating(spark, source, "enable_products", output, calls) as update:
        requests = update.tables.calls(
            "enable_product", "sku", "list_id", "setup.profile_id"
        )
        revision = catalog.enable_products(
            update.tables["products"], requests, source_list
        )
        return _publish(update, "products", revision, "product_additions")


def extend_promotions(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    new_end: date = YEAR_END,
) -> DataFrame:
    """Extend the requested promotions to ``new_end`` if they are enabled. Returns the old and new end dates."""
    with updating(spark, source, "extend_promotions", output, calls) as update:
        revision = promotions.extend(
            update.tables["promotions"],
            update.tables.calls("extend_promo", "promo_id"),
            new_end,
        )
        return _publish(update, "promotions", revision, "promotion_extensions")


def link_promotion_products(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Link additional products to existing promotions. Returns all links after the update."""
    with updating(spark, source, "link_promotion_products", output, calls) as update:
        requests = update.tables.calls("link_promo", "promo_id", "sku")
        revision = promotions.link_products(update.tables["promotions"], requests)
        return _publish(update, "promotions", revision, "promotion_links")


def ensure_assignments(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ensure the requested promotions target the given nodes. Returns the targets of each one's first assignment."""
    with updating(spark, source, "ensure_assignments", output, calls) as update:
        requests = update.tables.calls(
            "assign_promo", "promo_id", "setup.geo_node", "setup.segment_node"
        )
        revision = promotions.ensure_assignments(update.tables["promotions"], requests)
        return _publish(update, "promotions", revision, "assigned_targets")


def create_promotions(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
) -> DataFrame:
    """Create promotions from flat definitions, skipping existing names. Returns the new promotions."""
    with updating(spark, source, "create_promotions", output, calls) as update:
        definitions = update.tables.calls(
            "define_promo", col("input_text").alias("name"), "sku", "setup.*"
        )
        revision = promotions.create(
            update.tables["promotions"], definitions, start_date, end_date
        )
        return _publish(update, "promotions", revision, "created_promotions")


def release_promotion_changes(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    start_date: date = YEAR_START,
    end_date: date = YEAR_END,
) -> DataFrame:
    """Release new, relinked, reassigned and extended promotions in one batch, and reprice the open carts.

    Promotions and carts are published in a single version; other carts are unchanged. Returns each open cart's cost
    and promotion benefits before and after the latest release.
    """
    with updating(spark, source, "release_promotion_changes", output, calls) as update:
        requests = update.new_calls(
            releases.TOOLS,
            "tool",
            "promo_id",
            expr("input_text AS name"),
            "sku",
            "setup.*",
        )
        requests = materialize(requests, "release-calls")
        updated_promotions = releases.apply_release_calls(
            update.tables["promotions"], requests, start_date, end_date
        )
        updated_promotions = materialize(updated_promotions, "released-promotions")

        state = CartState.of(update.tables)
        promo_book = PromotionBook.on(update.tables, as_of)
        open_carts = state.carts.filter(
            is_pending() & is_unexpired(to_timestamp_ntz(as_of))
        )
        repriced_lines = with_deals(
            state.lines,
            open_carts,
            replace(
                promo_book,
                promotions=filter_active_promotions(updated_promotions, as_of),
            ),
        )
        repriced_lines = materialize(repriced_lines, "priced-lines")
        changes = settle(
            state, repriced_lines, as_of, open_carts.select("cart_id")
        ).tables() | {
            "promotions": updated_promotions,
            "release_effects": releases.compare_cart_deals(
                open_carts,
                with_deals(state.lines, open_carts, promo_book),
                repriced_lines,
            ),
        }
        return update.publish(
            changes, requests.select("call_id", "tool"), touched_carts=open_carts
        ).read("release_effects")


def enable_capabilities(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    codes: Sequence[str] = MEDIA_CAPABILITIES,
    actor: str = MIGRATION_USER,
) -> DataFrame:
    """Make the agent's voice and image capabilities editable by admins. Returns all capabilities after the update."""
    with updating(spark, source, "enable_capabilities", output) as update:
        return _publish(
            update,
            "companies",
            make_editable(update.tables["companies"], codes, actor, as_of),
            "capabilities",
        )


def publish_table_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    version: int = 1,
    tenant: str | None = None,
) -> DataFrame:
    """Publish a snapshot of the business tables, optionally filtered to one tenant. Returns their row counts.

    Flags are normalised to booleans and tables are partitioned by tenant. A missing or mistyped column fails the job
    before anything is written. An already published version is not overwritten. The snapshot can be the ``source`` of
    any other job, but not its ``output``.
    """
    store = VersionedStore(spark, output or new_scratch_path(spark, "snapshot"))
    if version not in store.numbers():
        tables = Tables(spark, source)
        snapshot = {
            name: normalise_flags(tables.checked(name)) for name in SNAPSHOT_TABLES
        }
        snapshot["cart_lines"] = skew_join(
            snapshot["cart_lines"],
            snapshot["carts"].select(*CART_KEY),
            ["cart_id"],
            "left",
        )
        tenant_filter = lit(True) if tenant is None else col("tenant") == tenant
        changes = {
            name: Replace(df.filter(tenant_filter), split_by="tenant")
            for name, df in snapshot.items()
        }
        store.publish(
            Version(spark, store.root, version - 1), changes, is_snapshot=True
        )

    published = store.version(version)
    active_flag_dfs = (
        published.read(name).selectExpr(
            f"'{name}' AS table_name",
            "tenant",
            f"int({flag_col or 'NULL'}) AS is_active",
        )
        for name, flag_col in SNAPSHOT_TABLES.items()
    )
    all_rows = reduce(DataFrame.union, active_flag_dfs)
    return all_rows.groupBy("table_name", "tenant").agg(
        count("*").alias("n_rows"), F.sum("is_active").alias("n_active")
    )


def export_relational_tables(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Publish the nested tables as flat parent and child tables for a relational database. Returns row counts."""
    tables = Tables(spark, source)
    store = VersionedStore(spark, output or new_scratch_path(spark, "relational"))
    flat_tables = {
        flat_name: df
        for name in relational.PARENTS
        for flat_name, df in relational.flatten(name, tables[name]).items()
    }
    version = store.publish(store.latest(), flat_tables)
    table_name_dfs = (
        version.read(name).select(lit(name).alias("table_name")) for name in flat_tables
    )
    return (
        reduce(DataFrame.union, table_name_dfs)
        .groupBy("table_name")
        .agg(count("*").alias("n_rows"))
    )


def _publish(
    update: JobRun, table: str, revision: Revision, report_name: str
) -> DataFrame:
    return update.publish({table: revision.table, report_name: revision.report}).read(
        report_name
    )
