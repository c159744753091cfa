"""DuckDB SQL reference queries for the cart update jobs.

Sequential add-to-cart and remove-from-cart calls have no query here; the tests replay those calls one at a time.
"""

from abasto.plans.catalog_sql import CUSTOMER_CONTEXTS_SQL
from abasto.plans.promotions_sql import (
    ELIGIBLE_PROMOTIONS_SQL,
    bonuses,
    discounts,
    cart_tier_matches_sql,
)
from abasto.plans.shared_sql import NOW, calls, entries, to_money, widen_decimal

_STORED_LINES = "SELECT * EXCLUDE (updated_at) FROM cart_lines"
_CHOICES = entries("carts", "choices", "cart_id", "tenant", "customer_id")
IS_ON_SALE = "EXISTS (SELECT 1 FROM products p WHERE p.tenant = c.tenant AND p.sku = l.sku AND p.active = 'S')"


def latest_carts_sql(condition: str) -> str:
    """Build a query for each customer's latest cart among those matching ``condition``."""
    return f"""
    SELECT * FROM carts WHERE customer_id <> '' AND {condition}
    QUALIFY row_number() OVER (PARTITION BY tenant, customer_id ORDER BY created_at DESC, cart_id) = 1
    """


PENDING_CARTS = latest_carts_sql("status IN ('ACTIVE', 'LINK_SENT')")


def _reprice_sql(lines_sql: str, match_filter: str = "true") -> str:
    return f"""
    WITH kept AS (SELECT * FROM ({lines_sql}) SEMI JOIN carts USING (cart_id) WHERE line_type <> 'BONUS'),
    matches AS (SELECT * FROM ({cart_tier_matches_sql("kept")}) m WHERE {match_filter})
    SELECT l.* REPLACE (
        CASE WHEN line_type <> 'SALE' THEN line_discounts WHEN d.pct IS NULL THEN 0 ELSE d.amount END AS line_discounts,
        CASE WHEN line_type <> 'SALE' THEN line_total WHEN d.pct IS NULL THEN line_subtotal
             ELSE {to_money("line_subtotal - d.amount")} END AS line_total)
    FROM kept l LEFT JOIN ({discounts("FROM matches")}) d ON d.cart_id = l.cart_id AND d.line_id = l.line_id
    UNION ALL
    SELECT cart_id,
           (SELECT max(line_id) FROM kept WHERE kept.cart_id = b.cart_id)
               + row_number() OVER (PARTITION BY cart_id ORDER BY line_id),
           bonus_sku, 'BONUS', bonus_qty, 0, 0, 0, 0, line_id
    FROM ({bonuses("FROM matches")}) b
    """


def _reprice_requested_carts_sql(lines_sql: str) -> str:
    """Build a query that reprices ``lines_sql`` for the carts in the ``valid`` CTE and keeps other carts' stored lines."""
    return f"""
    SELECT * FROM ({_reprice_sql(f"SELECT * FROM ({lines_sql}) SEMI JOIN valid USING (cart_id)")})
    UNION ALL
    SELECT * FROM ({_STORED_LINES}) ANTI JOIN valid USING (cart_id)
    """


def _last_non_null_sql(column: str) -> str:
    return f"last({column} ORDER BY call_id) FILTER ({column} IS NOT NULL)"


def _cart_id_sql(call_id: str) -> str:
    digest = f"sha256('cart/' || r.tenant || '/' || {call_id})"
    return f"concat_ws('-', {digest}[1:8], {digest}[9:12], {digest}[13:16], {digest}[17:20], {digest}[21:32])"


APPLY_PROMOTIONS_SQL = _reprice_sql(_STORED_LINES)

APPLY_CHOSEN_PROMOTIONS_SQL = _reprice_sql(
    _STORED_LINES,
    f"""NOT EXISTS (
        SELECT 1 FROM ({_CHOICES}) h JOIN ({ELIGIBLE_PROMOTIONS_SQL}) USING (tenant, customer_id, promo_id)
        WHERE h.cart_id = m.cart_id AND h.sku = m.sku AND h.promo_id <> m.promo_id)""",
)

MERGE_CART_LINES_SQL = f"""
WITH valid AS (SELECT l.* FROM ({calls("add_line")}) l JOIN carts c USING (cart_id, tenant) WHERE {IS_ON_SALE}),
items AS (
    SELECT cart_id, sku, min(call_id) AS first_call, {_last_non_null_sql("unit_price")} AS price,
           CASE WHEN bool_and(qty IS NOT NULL) THEN {to_money("sum(qty)")} END AS added,
           (SELECT min(line_id) FROM cart_lines l
            WHERE l.cart_id = valid.cart_id AND l.sku = valid.sku AND l.line_type = 'SALE') AS home
    FROM valid GROUP BY cart_id, sku
), merged AS (
    SELECT l.* FROM ({_STORED_LINES}) l ANTI JOIN items i ON i.cart_id = l.cart_id AND i.home = l.line_id
    UNION ALL BY NAME
    SELECT *, 'SALE' AS line_type, {to_money(widen_decimal("qty") + " * unit_price")} AS line_subtotal FROM (
        SELECT l.cart_id, l.line_id, l.sku, {to_money("l.qty + added")} AS qty,
               coalesce(price, l.unit_price) AS unit_price, l.bonus_origin_line
        FROM cart_lines l JOIN items i ON i.cart_id = l.cart_id AND i.home = l.line_id
        UNION ALL
        SELECT cart_id, (SELECT coalesce(max(line_id), 0) FROM cart_lines l WHERE l.cart_id = items.cart_id)
                   + row_number() OVER (PARTITION BY cart_id ORDER BY first_call),
               sku, added, coalesce(price, 0), NULL
        FROM items WHERE home IS NULL)
)
{_reprice_requested_carts_sql("FROM merged")}
"""

REMOVE_CART_LINES_SQL = f"""
WITH valid AS (SELECT * FROM ({calls("remove_line")}) SEMI JOIN carts USING (cart_id, tenant)),
named AS (
    SELECT l.cart_id, l.line_id
    FROM valid v JOIN cart_lines l ON l.cart_id = v.cart_id
    LEFT JOIN cart_lines origin ON origin.cart_id = l.cart_id AND origin.line_id = l.bonus_origin_line
    WHERE CASE WHEN v.line_id IS NOT NULL THEN l.line_id = v.line_id
               WHEN v.sku IS NOT NULL THEN l.sku = v.sku OR origin.sku = v.sku ELSE true END
)
{_reprice_requested_carts_sql(f"SELECT * FROM ({_STORED_LINES}) ANTI JOIN named USING (cart_id, line_id)")}
"""

PATCH_CART_LINES_SQL = f"""
SELECT cart_id, line_id, coalesce(p.sku, l.sku) AS sku, line_type, coalesce(p.qty, l.qty) AS qty,
       coalesce(p.unit_price, l.unit_price) AS unit_price, coalesce(p.subtotal, l.line_subtotal) AS line_subtotal,
       coalesce(p.discounts, l.line_discounts) AS line_discounts, coalesce(p.total, l.line_total) AS line_total,
       bonus_origin_line
FROM cart_lines l LEFT JOIN (
    SELECT cart_id, line_id, {_last_non_null_sql("sku")} AS sku, {_last_non_null_sql("qty")} AS qty,
           {_last_non_null_sql("unit_price")} AS unit_price, {_last_non_null_sql("amounts.subtotal")} AS subtotal,
           {_last_non_null_sql("amounts.discounts")} AS discounts, {_last_non_null_sql("amounts.total")} AS total
    FROM ({calls("patch_line")}) SEMI JOIN carts USING (cart_id, tenant) GROUP BY cart_id, line_id
) p USING (cart_id, line_id)
"""

PATCH_CARTS_SQL = f"""
SELECT cart_id, tenant, coalesce(p.customer_id, c.customer_id) AS customer_id, coalesce(p.store, c.store) AS store,
       coalesce(p.status, c.status) AS status, coalesce(p.expires_at, c.expires_at) AS expires_at,
       coalesce(p.subtotal, c.subtotal) AS subtotal, coalesce(p.discounts, c.discounts_total) AS discounts_total,
       coalesce(p.total, c.total) AS total, coalesce(p.updated_at, c.updated_at) AS updated_at
FROM carts c LEFT JOIN (
    SELECT cart_id, tenant, {_last_non_null_sql("customer_id")} AS customer_id, {_last_non_null_sql("store")} AS store,
           {_last_non_null_sql("status")} AS status, {_last_non_null_sql("expires_at")} AS expires_at,
           {_last_non_null_sql("amounts.subtotal")} AS subtotal, {_last_non_null_sql("amounts.discounts")} AS discounts,
           {_last_non_null_sql("amounts.total")} AS total, {NOW} AS updated_at
    FROM ({calls("patch_cart")}) GROUP BY cart_id, tenant
) p USING (cart_id, tenant)
"""

SET_CART_STATUS_SQL = f"""
WITH RECURSIVE requests AS (
    SELECT call_id, cart_id, tenant, status, row_number() OVER (PARTITION BY cart_id, tenant ORDER BY call_id) AS turn
    FROM ({calls("set_status")})
), steps AS (
    SELECT NULL::BIGINT AS call_id, cart_id, tenant, 0::BIGINT AS turn, true AS is_accepted, status AS status_before,
           status AS status_after
    FROM carts
    UNION ALL
    SELECT r.call_id, r.cart_id, r.tenant, r.turn,
           r.status IS DISTINCT FROM 'CANCELLED' OR coalesce(s.status_after IN ('ACTIVE', 'READY'), false) AS goes,
           s.status_after, CASE WHEN goes THEN r.status ELSE s.status_after END
    FROM steps s JOIN requests r ON r.cart_id = s.cart_id AND r.tenant = s.tenant AND r.turn = s.turn + 1
)
SELECT call_id, r.cart_id, coalesce(is_accepted::INTEGER, 0) AS rows_affected, status_before, status_after
FROM requests r LEFT JOIN steps USING (call_id)
"""

DELETE_CARTS_SQL = f"""
SELECT cart_id, tenant, status, total, (SELECT count(*) FROM cart_lines l WHERE l.cart_id = c.cart_id) AS n_lines,
       len(choices) AS n_choices
FROM carts c ANTI JOIN ({calls("delete_cart")}) USING (cart_id, tenant)
"""

CHOOSE_PROMOTIONS_SQL = f"""
WITH accepted AS (
    SELECT c.cart_id, r.call_id, r.tool, r.sku, r.promo_id
    FROM ({calls("choose_promo", "clear_promo")}) r
    JOIN ({latest_carts_sql("status = 'ACTIVE'")}) c USING (tenant, customer_id)
    WHERE r.tool = 'clear_promo' OR r.sku IS NOT NULL AND r.promo_id IS NOT NULL
)
SELECT * FROM (
    SELECT cart_id, sku, promo_id, NULL::BIGINT AS set_by FROM ({_CHOICES})
    UNION ALL
    SELECT cart_id, sku, promo_id, call_id FROM accepted WHERE tool = 'choose_promo') h
WHERE NOT EXISTS (
    SELECT 1 FROM accepted a
    WHERE a.cart_id = h.cart_id AND (a.sku IS NULL OR a.sku = h.sku) AND (h.set_by IS NULL OR a.call_id > h.set_by))
"""

CREATE_CARTS_SQL = f"""
SELECT r.call_id, {_cart_id_sql("r.call_id")} AS cart_id, r.tenant, r.customer_id, r.store, r.store AS warehouse,
       coalesce(r.status, 'ACTIVE') AS status, coalesce(r.amounts.subtotal, 0) AS subtotal,
       coalesce(r.amounts.discounts, 0) AS discounts_total, coalesce(r.amounts.total, 0) AS total, {NOW} AS created_at,
       coalesce(r.expires_at, {NOW} + INTERVAL 7 DAY) AS expires_at, coalesce(r.list_id, x.catalog_list) AS list_id,
       c.address, c.tax_id, 'FC' AS tx_type, '00001' AS billing_origin
FROM ({calls("create_cart")}) r
LEFT JOIN customer_master c ON c.tenant = r.tenant AND c.customer_id = nullif(r.customer_id, '')
LEFT JOIN ({CUSTOMER_CONTEXTS_SQL}) x ON x.tenant = c.tenant AND x.customer_id = c.customer_id
WHERE r.tenant IS NOT NULL
"""

START_CARTS_SQL = f"""
SELECT r.call_id,
       CASE WHEN NOT is_valid THEN 'invalid' WHEN r.call_id > first_call OR c.status = 'ACTIVE' THEN 'reused'
            WHEN c.status = 'LINK_SENT' THEN 'reopened' ELSE 'created' END AS outcome,
       c.cart_id AS stored_cart_id, CASE WHEN is_valid AND c.cart_id IS NULL THEN first_call END AS created_by,
       CASE WHEN is_valid THEN coalesce(c.cart_id, {_cart_id_sql("first_call")}) END AS cart_id
FROM (SELECT *, tenant IS NOT NULL AND coalesce(customer_id, '') <> '' AS is_valid,
             min(call_id) OVER (PARTITION BY tenant, customer_id) AS first_call
      FROM ({calls("start_cart")})) r
LEFT JOIN ({PENDING_CARTS}) c ON c.tenant = r.tenant AND c.customer_id = r.customer_id
"""

REPAIR_ORPHAN_LINES_SQL = f"""
SELECT cart_id, tenant, count(line_id) FILTER (NOT stays) AS n_removed, count(line_id) FILTER (stays) AS n_kept,
       old_total, {widen_decimal("coalesce(sum(line_subtotal) FILTER (stays), 0)")} AS subtotal,
       {widen_decimal("coalesce(sum(line_discounts) FILTER (stays), 0)")} AS discounts_total,
       {widen_decimal("coalesce(sum(line_total) FILTER (stays), 0)")} AS total
FROM (SELECT *, c.total AS old_total, {IS_ON_SALE} AS stays
      FROM carts c LEFT JOIN ({_STORED_LINES}) l USING (cart_id) WHERE c.status = 'ACTIVE')
GROUP BY cart_id, tenant, old_total
"""
