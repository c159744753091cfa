"""Jobs that read carts without modifying them: summaries, receipts, validations and audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from abasto.operators.carts import audits, lines, repricing, state, stock, views
from abasto.operators.chat import rendering
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.plans.update import updating
from abasto.settings import AS_OF, DEFAULT_LIST
from abasto.sources.schemas import CART_KEY, LINE_KEY
from abasto.sources.store import JsonDocuments
from abasto.sources.tables import Source, Tables, customer_id_or_null


def repriced_cart_totals(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Compute each cart's total under the promotions active on ``as_of``, and its drift from the stored total."""
    tables = Tables(spark, source)
    return repricing.repriced_totals(
        tables["carts"], tables["cart_lines"], PromotionBook.on(tables, as_of)
    )


def cart_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each cart's stored lines into its expected header totals."""
    tables = Tables(spark, source)
    return state.with_line_sums(tables["carts"].select(*CART_KEY), tables["cart_lines"])


def read_carts(
    spark: SparkSession, source: Source, *, calls: str | DataFrame | None = None
) -> DataFrame:
    """Fetch the requested cart headers with one or all of their lines, scoped to the caller's tenant."""
    tables = Tables(spark, source, calls)
    return views.read_carts(
        tables.calls("read_cart", "cart_id", "line_id"),
        tables["carts"],
        tables["cart_lines"],
    )


def cart_summary(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    named: bool = True
) -> DataFrame:
    """Return each cart's header, sorted lines and delivery address, and publish one JSON document per cart.

    If ``named`` is false, the product table is not read and the SKU is used as the product name.
    """
    with updating(spark, source, "cart_summary", output) as update:
        headers, cart_lines = _get_display_carts(update.tables, named)
        update.publish(
            {"cart_documents": JsonDocuments(views.documents(headers, cart_lines))}
        )
    return views.build_summary_rows(headers, cart_lines, update.tables["cart_lines"])


def render_cart_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Render each cart's receipt as a chat message, with discounts, total and delivery address."""
    return rendering.render_receipts(
        *_get_display_carts(Tables(spark, source), named=True)
    )


def delivery_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cart's delivery address, or null if the customer has no active address."""
    tables = Tables(spark, source)
    return views.with_delivery_address(
        tables["carts"], tables["customer_master"]
    ).select("cart_id", "delivery.*")


def line_discount_view(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the customer-facing subtotal, discount and integer discount percentage for each stored line."""
    return Tables(spark, source)["cart_lines"].select(
        *LINE_KEY,
        *(col.alias(name) for name, col in views.display_amount_columns().items())
    )


def checkout_links(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    as_of: date = AS_OF
) -> DataFrame:
    """Check each checkout request for an open cart with a positive total, and if found set the link to modify mode."""
    tables = Tables(spark, source, calls)
    return views.checkout_links(
        tables.calls("checkout_link", customer_id_or_null(), "input_text"),
        tables["carts"],
        as_of,
    )


def check_stock(
    spark: SparkSession, source: Source, *, calls: str | DataFrame | None = None
) -> DataFrame:
    """Check each add-to-cart request against store stock and the quantity already in the cart, without applying it."""
    tables = Tables(spark, source, calls)
    return stock.check_stock(
        tables.calls(
            "add_product", customer_id_or_null(), "store", "sku", "qty", "add_all"
        ),
        tables,
    )


def validate_skus(
    spark: SparkSession, source: Source, *, calls: str | DataFrame | None = None
) -> DataFrame:
    """Validate a batch of new lines against the carts and the catalog, as a dry run of the merge."""
    tables = Tables(spark, source, calls)
    validated = lines.validate_line_requests(
        tables.calls("add_line", "cart_id", "sku"), tables["carts"], tables["products"]
    )
    return validated.selectExpr(
        "call_id", "cart_id", "sku", "reason IS NULL AS accepted", "reason"
    )


def oversold_stock(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Find products whose total quantity across open carts exceeds the store's stock."""
    return stock.oversold(Tables(spark, source), as_of)


def orphan_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Report the lines of active carts whose product is missing from the catalog or inactive."""
    tables = Tables(spark, source)
    orphans = audits.orphan_lines(
        tables["carts"], tables["cart_lines"], tables["products"]
    )
    return orphans.select(
        *LINE_KEY, "tenant", "customer_id", "sku", "qty", "unit_price", "line_total"
    )


def cart_total_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find carts whose header totals do not match the sum of their lines, or whose lines have no header."""
    tables = Tables(spark, source)
    return audits.find_total_mismatches(tables["carts"], tables["cart_lines"])


def audit_cart_prices(
    spark: SparkSession, source: Source, *, default_list: str = DEFAULT_LIST
) -> DataFrame:
    """Find lines of unfinished orders whose price differs from the customer's catalog, with the monetary impact.

    Add-to-cart does not validate the caller's price, so incorrect prices are detected here.
    """
    return audits.audit_prices(Tables(spark, source), default_list)


def _get_display_carts(tables: Tables, named: bool) -> tuple[DataFrame, DataFrame]:
    headers = views.with_delivery_address(tables["carts"], tables["customer_master"])
    return headers, views.get_lines_with_product_names(
        tables["carts"], tables["cart_lines"], tables["products"] if named else None
    )
