"""Jobs that modify carts. Each publishes its changes and one outcome per call as a single version."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from abasto.operators.carts import audits, choices, headers, lines, stranded
from abasto.operators.carts.commands import LINE_HISTORY, CommandDesk, Edits
from abasto.operators.carts.replay import ADD, REMOVE, SET_STATUS
from abasto.operators.carts.repricing import reprice
from abasto.operators.carts.state import (
    HEADER_TO_LINE_AMOUNTS,
    CartState,
    with_line_count,
)
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.plans.update import JobRun, updating
from abasto.settings import AS_OF, DEFAULT_LIST
from abasto.sources.schemas import CART_KEY, LINE_KEY
from abasto.sources.scratch import materialize
from abasto.sources.store import Append, Version
from abasto.sources.tables import Source, Tables, customer_id_or_null


def apply_promotions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    carts: str | DataFrame | None = None,
) -> DataFrame:
    """Reprice all carts: apply each line's best discount and free goods, and update the discount ledger and totals.

    ``carts``, a table with a ``cart_id`` column, limits the job to those carts. Returns all lines after the update.
    """
    if carts is not None:
        carts = (
            (carts if isinstance(carts, DataFrame) else spark.read.parquet(carts))
            .select("cart_id")
            .distinct()
        )
    with updating(spark, source, "apply_promotions", output) as update:
        return _read_cart_lines(
            update.publish(_reprice_tables(update, as_of, carts), touched_carts=carts)
        )


def apply_chosen_promotions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Reprice all carts, applying only the chosen promotion to products for which the customer chose one."""
    with updating(spark, source, "apply_chosen_promotions", output) as update:
        promo_book = PromotionBook.on(update.tables, as_of)
        return _read_cart_lines(
            update.publish(
                reprice(
                    CartState.of(update.tables), promo_book, as_of, honour_choices=True
                ).tables()
            )
        )


def add_to_cart(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Process add-to-cart requests in order: find the cart, check stock and product, merge the line and reprice."""
    with updating(spark, source, "add_to_cart", output, calls) as update:
        state, outcomes, history = _apply_edits(update, ADD, as_of, default_list)
        columns = [
            "call_id",
            "outcome",
            "available",
            "in_cart",
            "qty",
            "line_id",
            "cart_discount",
            "cart_total",
        ]
        changes = state.tables() | {LINE_HISTORY: Append(history)}
        update.publish(
            changes,
            outcomes.select(*columns, "cart_id", "run", "step"),
            touched_carts=outcomes,
        )
        return update.outcomes().select(columns)


def remove_from_cart(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Remove a product and its associated free goods from each customer's pending cart, then reprice the cart."""
    with updating(spark, source, "remove_from_cart", output, calls) as update:
        state, outcomes, _ = _apply_edits(update, REMOVE, as_of, default_list)
        columns = [
            "call_id",
            "outcome != 'invalid' AS ok",
            "stored_cart_id",
            "rows_affected",
            "n_lines",
            "cart_total",
        ]
        update.publish(
            state.tables(),
            outcomes.selectExpr(*columns, "cart_id"),
            touched_carts=outcomes,
        )
        return update.outcomes().drop("cart_id")


def start_carts(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Get or create each customer's pending cart, reopening it if its checkout link was sent."""
    with updating(spark, source, "start_carts", output, calls) as update:
        requests = update.new_calls("start_cart", customer_id_or_null(), "store")
        carts, start_results = headers.start(
            update.tables["carts"], requests, update.tables, as_of, default_list
        )
        outcomes = start_results.select(
            "call_id", "outcome", "stored_cart_id", "created_by", "cart_id"
        )
        update.publish({"carts": carts}, outcomes, touched_carts=outcomes)
        return update.outcomes()


def create_carts(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    default_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Create cart headers in bulk, with defaults and the customer's price list, address and tax id."""
    with updating(spark, source, "create_carts", output, calls) as update:
        request_columns = (
            "customer_id",
            "store",
            "list_id",
            "status",
            "expires_at",
            *_amount_columns(*HEADER_TO_LINE_AMOUNTS),
        )
        requests = update.new_calls("create_cart", *request_columns).filter(
            "tenant IS NOT NULL"
        )
        new_carts = headers.new_headers(requests, update.tables, as_of, default_list)
        carts = headers.appended(update.tables["carts"], new_carts)
        update.publish(
            {"carts": carts}, new_carts.drop("updated_at"), touched_carts=new_carts
        )
        return update.outcomes()


def patch_carts(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge partial updates into the cart headers, field by field. Returns all headers after the update."""
    with updating(spark, source, "patch_carts", output, calls) as update:
        patches = update.new_calls(
            "patch_cart",
            "cart_id",
            "customer_id",
            "store",
            "status",
            "expires_at",
            *_amount_columns(*HEADER_TO_LINE_AMOUNTS),
        )
        carts, outcomes = headers.patch(
            update.tables["carts"], patches, as_of, update.earlier_outcomes
        )
        version = update.publish({"carts": carts}, outcomes, touched_carts=patches)
        return version.read("carts").select(*CART_KEY, *headers.PATCHABLE, "updated_at")


def set_cart_status(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Confirm, cancel or reopen orders in call order. Only an active or ready cart can be cancelled."""
    with updating(spark, source, "set_cart_status", output, calls) as update:
        requests = update.new_calls(SET_STATUS, "cart_id", "status")
        carts, outcomes = headers.set_status(update.tables["carts"], requests, as_of)
        update.publish({"carts": carts}, outcomes, touched_carts=outcomes)
        return update.outcomes()


def delete_carts(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Delete the requested carts, cascading to their lines, choices and ledger rows. Returns the remaining carts."""
    with updating(spark, source, "delete_carts", output, calls) as update:
        requests = update.new_calls("delete_cart", "cart_id")
        state, outcomes = headers.delete(CartState.of(update.tables), requests)
        version = update.publish(state.tables(), outcomes, touched_carts=requests)
    remaining_carts = with_line_count(version.read("carts"), version.read("cart_lines"))
    return remaining_carts.selectExpr(
        *CART_KEY, "status", "total", "n_lines", "bigint(size(choices)) AS n_choices"
    )


def choose_promotions(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Set or clear each customer's chosen promotion for a product, and reprice their carts.

    Returns all choices after the update. Choices take effect only in :func:`apply_chosen_promotions`.
    """
    with updating(spark, source, "choose_promotions", output, calls) as update:
        carts = update.tables["carts"]
        requests = update.new_calls(
            [choices.CHOOSE_PROMO, choices.CLEAR_PROMO],
            "tool",
            customer_id_or_null(),
            "sku",
            "promo_id",
        )
        requests = materialize(
            choices.validate_choice_requests(requests, carts), "choice-requests"
        )
        merged_choices = choices.merge_choices(carts, requests.filter("ok"))
        changes = _reprice_tables(
            update, as_of, _distinct_cart_ids(requests.filter("ok"))
        )
        changes |= {
            "carts": choices.with_choices(changes["carts"], merged_choices),
            "cart_choices": merged_choices,
        }
        outcomes = requests.select("call_id", "ok", "cart_id", "reason")
        return update.publish(changes, outcomes, touched_carts=outcomes).read(
            "cart_choices"
        )


def merge_cart_lines(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Validate and merge a batch of new lines, then reprice the affected carts. Returns all lines after the update."""
    with updating(spark, source, "merge_cart_lines", output, calls) as update:
        tables = update.tables
        requests = update.new_calls("add_line", "cart_id", "sku", "qty", "unit_price")
        requests = materialize(
            lines.validate_line_requests(requests, tables["carts"], tables["products"]),
            "line-requests",
        )
        merged_lines, outcomes = lines.merge(tables["cart_lines"], requests)
        outcomes = materialize(
            outcomes.select("call_id", *LINE_KEY, "reason"), "line-outcomes"
        )
        changed_ids = _distinct_cart_ids(outcomes.filter("reason IS NULL"))
        return _read_cart_lines(
            update.publish(
                _reprice_tables(update, as_of, changed_ids, lines=merged_lines),
                outcomes,
                touched_carts=changed_ids,
            )
        )


def merge_open_carts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge the lines of each customer's older open carts into their pending cart, and reprice it.

    The emptied source carts are deleted, so the job is idempotent. Returns the lines of the target carts.
    """
    with updating(spark, source, "merge_open_carts", output) as update:
        source_carts = materialize(
            stranded.find_stranded_carts(update.tables["carts"], as_of), "donor-carts"
        )
        state, moved_lines = stranded.merge_stranded_carts(
            CartState.of(update.tables), source_carts, update.tables["products"], as_of
        )
        target_ids = source_carts.selectExpr("target_id AS cart_id").distinct()
        changes = reprice(
            state, PromotionBook.on(update.tables, as_of), as_of, target_ids
        ).tables()
        changes |= {
            "merged_carts": Append(source_carts),
            "moved_lines": Append(moved_lines),
        }
        version = update.publish(
            changes, touched_carts=target_ids.union(source_carts.select("cart_id"))
        )
    all_target_ids = version.read("merged_carts").selectExpr("target_id AS cart_id")
    return _read_cart_lines(version).join(all_target_ids, "cart_id", "left_semi")


def patch_cart_lines(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge partial updates into cart lines without recomputing amounts. Returns all lines after the update."""
    with updating(spark, source, "patch_cart_lines", output, calls) as update:
        patches = update.new_calls(
            "patch_line",
            *LINE_KEY,
            "sku",
            "qty",
            "unit_price",
            *_amount_columns(*HEADER_TO_LINE_AMOUNTS.values()),
        )
        tables = update.tables
        patched_lines, outcomes = lines.patch(
            tables["cart_lines"],
            tables["carts"],
            patches,
            as_of,
            update.earlier_outcomes,
        )
        return _read_cart_lines(
            update.publish(
                {"cart_lines": patched_lines}, outcomes, touched_carts=patches
            )
        )


def remove_cart_lines(
    spark: SparkSession,
    source: Source,
    *,
    calls: str | DataFrame | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Delete lines by line id, product or cart, then reprice the affected carts. Returns all remaining lines."""
    with updating(spark, source, "remove_cart_lines", output, calls) as update:
        requests = update.new_calls("remove_line", *LINE_KEY, "sku")
        remaining_lines, outcomes = lines.remove(
            update.tables["cart_lines"], update.tables["carts"], requests
        )
        changed_ids = _distinct_cart_ids(outcomes.filter("ok"))
        changes = _reprice_tables(update, as_of, changed_ids, lines=remaining_lines)
        return _read_cart_lines(
            update.publish(changes, outcomes, touched_carts=changed_ids)
        )


def repair_orphan_lines(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: date = AS_OF,
    apply: bool = False,
) -> DataFrame:
    """Report how deleting lines with invalid products affects each active cart. Dry run unless ``apply`` is set."""

    def build_report(tables: Tables) -> DataFrame:
        return audits.build_repair_report(
            tables["carts"], tables["cart_lines"], tables["products"]
        )

    with updating(spark, source, "repair_orphan_lines", output) as update:
        if not apply:
            return build_report(update.tables)
        state = CartState.of(update.tables)
        orphans = materialize(
            audits.orphan_lines(state.carts, state.lines, update.tables["products"]),
            "orphan-lines",
        )
        changes = audits.repair_carts(state, orphans, as_of).tables()
        changes |= {
            "deleted_orphan_lines": orphans,
            "orphan_repairs": build_report(update.tables),
        }
        return update.publish(changes).read("orphan_repairs")


def _reprice_tables(
    update: JobRun, as_of: date, cart_ids: DataFrame | None, **changed: DataFrame
) -> dict[str, DataFrame]:
    state = replace(CartState.of(update.tables), **changed)
    return reprice(
        state, PromotionBook.on(update.tables, as_of), as_of, cart_ids
    ).tables()


def _apply_edits(update: JobRun, tool: str, as_of: date, default_list: str) -> Edits:
    commands = update.new_calls(
        tool,
        "tool",
        customer_id_or_null(),
        "store",
        "sku",
        "qty",
        "unit_price",
        "add_all",
    )
    processor = CommandDesk(
        update.tables, PromotionBook.on(update.tables, as_of), as_of, default_list
    )
    return processor.edit(CartState.of(update.tables), tool, commands)


def _amount_columns(*names: str) -> list[Column]:
    """Return a call's subtotal, discounts and total columns, aliased to the given target column names."""
    fields = ("amounts.subtotal", "amounts.discounts", "amounts.total")
    return [col(field).alias(name) for field, name in zip(fields, names, strict=True)]


def _distinct_cart_ids(rows: DataFrame) -> DataFrame:
    return rows.select("cart_id").distinct()


def _read_cart_lines(version: Version) -> DataFrame:
    return version.read("cart_lines").select(
        *LINE_KEY,
        "sku",
        "line_type",
        "qty",
        "unit_price",
        *HEADER_TO_LINE_AMOUNTS.values(),
        "bonus_origin_line",
    )
