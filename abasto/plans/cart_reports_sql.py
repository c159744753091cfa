"""DuckDB SQL reference queries for the cart report jobs."""

from abasto.plans.cart_updates_sql import (
    APPLY_PROMOTIONS_SQL,
    IS_ON_SALE,
    PENDING_CARTS,
    latest_carts_sql,
)
from abasto.plans.catalog_sql import (
    CUSTOMER_CONTEXTS_SQL,
    LIST_PRICES_SQL,
    STOCK_ON_HAND_SQL,
)
from abasto.plans.promotions_sql import BEST_DISCOUNTS_SQL
from abasto.plans.shared_sql import NOW, calls, entries, widen_decimal

_OPEN_CART_CONDITION = (
    f"status IN ('ACTIVE', 'LINK_SENT') AND (expires_at IS NULL OR expires_at > {NOW})"
)


def _sum_sql(value: str) -> str:
    return widen_decimal(f"coalesce(sum({value}), 0)")


def _round_price_sql(amount: str) -> str:
    return f"round(coalesce({amount}, 0), 2)::DECIMAL(18,2)"


_LINE_SUMS = f"""
{_sum_sql("l.line_subtotal")} AS subtotal, {_sum_sql("l.line_discounts")} AS discounts_total,
{_sum_sql("l.line_total")} AS total
"""

CART_TOTALS_SQL = f"""
SELECT cart_id, tenant, {_LINE_SUMS} FROM carts LEFT JOIN cart_lines l USING (cart_id) GROUP BY cart_id, tenant
"""

REPRICED_CART_TOTALS_SQL = f"""
SELECT cart_id, c.tenant, {_LINE_SUMS}, count(d.pct) AS n_discounted,
       {_sum_sql("CASE WHEN l.line_type = 'BONUS' THEN l.qty END")} AS bonus_units, c.total AS stored_total,
       {widen_decimal(_sum_sql("l.line_total") + " - c.total")} AS drift
FROM carts c
LEFT JOIN ({APPLY_PROMOTIONS_SQL}) l USING (cart_id)
LEFT JOIN ({BEST_DISCOUNTS_SQL}) d USING (cart_id, line_id)
GROUP BY cart_id, c.tenant, c.total
"""

CART_TOTAL_MISMATCHES_SQL = f"""
SELECT * FROM (
    SELECT cart_id, CASE WHEN c.tenant IS NULL THEN 'no_header' ELSE 'stale_totals' END AS problem,
           count(line_id) AS n_lines, subtotal, discounts_total, total, {_sum_sql("l.line_subtotal")} AS line_subtotal,
           {_sum_sql("l.line_discounts")} AS line_discounts, {_sum_sql("l.line_total")} AS line_total
    FROM carts c FULL JOIN cart_lines l USING (cart_id) GROUP BY ALL)
WHERE (subtotal = line_subtotal AND discounts_total = line_discounts AND total = line_total) IS NOT TRUE
"""

READ_CARTS_SQL = f"""
SELECT r.call_id, c.cart_id, c.tenant, c.customer_id, c.store, c.subtotal, c.discounts_total, c.total, c.status,
       c.created_at, c.expires_at, l.line_id, l.sku, l.line_type, l.qty, l.unit_price, l.line_total
FROM ({calls("read_cart")}) r
JOIN carts c ON c.cart_id = r.cart_id AND c.tenant = r.tenant
LEFT JOIN cart_lines l ON l.cart_id = c.cart_id AND (r.line_id IS NULL OR l.line_id = r.line_id)
"""

DELIVERY_ADDRESSES_SQL = f"""
SELECT c.cart_id, a.address, a.municipality, a.province
FROM carts c LEFT JOIN (
    SELECT * FROM ({entries("customer_master", "addresses", "tenant", "customer_id")})
    WHERE active = 'S' AND address IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tenant, customer_id ORDER BY address, municipality NULLS FIRST, province NULLS FIRST) = 1
) a ON a.tenant = c.tenant AND a.customer_id = nullif(c.customer_id, '')
"""

CART_SUMMARY_SQL = f"""
SELECT c.cart_id,
       (count(l.line_id) OVER (
           PARTITION BY c.cart_id
           ORDER BY coalesce(l.bonus_origin_line, l.line_id), l.line_type <> 'SALE', l.line_id))::INTEGER AS position,
       c.customer_id, c.status, c.total, l.line_id, l.sku, coalesce(p.name, l.sku) AS name, l.line_type, l.qty,
       l.unit_price, l.line_total, a.address, a.municipality, a.province
FROM carts c
JOIN ({DELIVERY_ADDRESSES_SQL}) a ON a.cart_id = c.cart_id
LEFT JOIN cart_lines l ON l.cart_id = c.cart_id
LEFT JOIN products p ON p.tenant = c.tenant AND p.sku = l.sku AND p.active = 'S'
"""

LINE_DISCOUNT_VIEW_SQL = f"""
SELECT cart_id, line_id, {_round_price_sql(widen_decimal("qty") + " * unit_price")} AS subtotal,
       {_round_price_sql("CASE WHEN line_type = 'SALE' THEN subtotal - coalesce(line_total, 0) END")} AS discount,
       CASE WHEN subtotal > 0 AND discount > 0
            THEN (discount * 20000 + subtotal * 100)::BIGINT // (subtotal * 200)::BIGINT ELSE 0 END AS pct
FROM cart_lines
"""

RENDER_CART_RECEIPTS_SQL = f"""
SELECT cart_id, concat_ws(chr(10),
    '🧾 *Resumen de tu pedido*',
    repeat('─', 16),
    string_agg(concat_ws(chr(10),
        rtrim(rtrim(coalesce(qty, 0)::VARCHAR, '0'), '.') || ' x *' || coalesce(name, '') || '* = *Q'
            || {_round_price_sql("line_total")} || '*',
        CASE WHEN pct > 0 THEN '   🎁 descuento ' || pct || '% (-Q' || discount || ')' END
    ), chr(10) ORDER BY position),
    repeat('─', 16),
    '💰 *Total: Q' || {_round_price_sql("total")} || '*',
    '📦 Entrega: ' || address) AS message
FROM ({CART_SUMMARY_SQL}) JOIN ({LINE_DISCOUNT_VIEW_SQL}) USING (cart_id, line_id)
GROUP BY cart_id, total, address
"""

LIVE_CARTS = latest_carts_sql(f"total > 0 AND {_OPEN_CART_CONDITION}")

CHECKOUT_LINKS_SQL = f"""
SELECT r.call_id, c.cart_id IS NOT NULL AS has_cart, c.cart_id,
       nullif(r.input_text, '')
           || CASE WHEN has_cart AND NOT contains(r.input_text, 'mode=') THEN '&mode=modify' ELSE '' END AS url
FROM ({calls("checkout_link")}) r
LEFT JOIN ({LIVE_CARTS}) c
       ON c.tenant = r.tenant AND c.customer_id = r.customer_id AND r.input_text <> ''
"""

CHECK_STOCK_SQL = f"""
SELECT call_id, available, in_cart, wanted AS qty, wanted > 0 AND in_cart + wanted <= available AS ok,
       CASE WHEN ok THEN NULL WHEN add_all IS NOT TRUE THEN 'too_few'
            WHEN available <= 0 THEN 'no_stock' ELSE 'all_in_cart' END AS reason
FROM (SELECT r.call_id, r.add_all, coalesce(s.stock, 0) AS available, coalesce(h.held, 0) AS in_cart,
             {widen_decimal("CASE WHEN r.add_all THEN greatest(available - in_cart, 0) ELSE coalesce(r.qty, 0) END")} AS wanted
      FROM ({calls("add_product")}) r
      LEFT JOIN ({CUSTOMER_CONTEXTS_SQL}) x ON x.tenant = r.tenant AND x.customer_id = nullif(r.customer_id, '')
      LEFT JOIN ({STOCK_ON_HAND_SQL}) s
             ON s.tenant = r.tenant AND s.store = coalesce(x.store, r.store) AND s.sku = r.sku
      LEFT JOIN ({PENDING_CARTS}) c ON c.tenant = r.tenant AND c.customer_id = r.customer_id
      LEFT JOIN (SELECT cart_id, sku, {_sum_sql("qty")} AS held FROM cart_lines GROUP BY cart_id, sku) h
             ON h.cart_id = c.cart_id AND h.sku = r.sku)
"""

VALIDATE_SKUS_SQL = f"""
SELECT call_id, cart_id, sku, reason IS NULL AS accepted, reason
FROM (SELECT l.*, CASE WHEN c.cart_id IS NULL THEN 'unknown_cart' WHEN NOT {IS_ON_SALE} THEN 'unknown_sku' END AS reason
      FROM ({calls("add_line")}) l LEFT JOIN carts c ON c.cart_id = l.cart_id AND c.tenant = l.tenant)
"""

OVERSOLD_STOCK_SQL = f"""
SELECT tenant, store, sku, n_carts, demand, coalesce(s.stock, 0) AS stock,
       {widen_decimal("demand - coalesce(s.stock, 0)")} AS shortfall
FROM (SELECT c.tenant, coalesce(x.store, c.store) AS store, l.sku, count(DISTINCT c.cart_id) AS n_carts,
             {_sum_sql("l.qty")} AS demand
      FROM carts c
      JOIN cart_lines l ON l.cart_id = c.cart_id
      LEFT JOIN ({CUSTOMER_CONTEXTS_SQL}) x ON x.tenant = c.tenant AND x.customer_id = nullif(c.customer_id, '')
      WHERE {_OPEN_CART_CONDITION} AND l.qty > 0 GROUP BY ALL) d
LEFT JOIN ({STOCK_ON_HAND_SQL}) s USING (tenant, store, sku)
WHERE store IS NOT NULL AND sku IS NOT NULL AND shortfall > 0
"""

ORPHAN_LINES_SQL = f"""
SELECT cart_id, l.line_id, c.tenant, c.customer_id, l.sku, l.qty, l.unit_price, l.line_total
FROM carts c JOIN cart_lines l USING (cart_id) WHERE c.status = 'ACTIVE' AND NOT {IS_ON_SALE}
"""

AUDIT_CART_PRICES_SQL = f"""
SELECT cart_id, line_id, tenant, sku, qty, unit_price, list_id, gross_price,
       CASE WHEN price IS NULL THEN 'not_listed' WHEN unit_price IS NULL OR unit_price <= 0 THEN 'unpriced'
            WHEN unit_price = price THEN 'tax_missing' WHEN unit_price < gross_price THEN 'too_low'
            ELSE 'too_high' END AS finding,
       round(({widen_decimal("unit_price")} - gross_price) * qty, 4) AS gap
FROM (SELECT c.cart_id, c.tenant, coalesce(x.catalog_list, o.base_list) AS list_id
      FROM carts c
      LEFT JOIN ({CUSTOMER_CONTEXTS_SQL}) x ON x.tenant = c.tenant AND x.customer_id = nullif(c.customer_id, '')
      LEFT JOIN companies o ON o.tenant = c.tenant
      WHERE c.status IN ('ACTIVE', 'LINK_SENT', 'READY'))
JOIN cart_lines USING (cart_id)
LEFT JOIN ({LIST_PRICES_SQL}) USING (tenant, sku, list_id)
WHERE line_type = 'SALE' AND (unit_price = gross_price) IS NOT TRUE
"""
