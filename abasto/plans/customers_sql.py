"""DuckDB SQL reference queries for the customer jobs."""

from abasto.plans.catalog_sql import (
    BRANDS,
    CATEGORIES,
    CUSTOMER_CONTEXTS_SQL,
    LIST_PRICES_SQL,
    PRODUCT_IMAGES_SQL,
    STOCK_ON_HAND_SQL,
    UNITS,
)
from abasto.plans.shared_sql import calls, widen_decimal

_SALES_LINES = """
SELECT tenant, i.customer_id, l.sku, l.qty, tx_no, i.issued_at
FROM invoice_lines l JOIN invoices i USING (tenant, store, register, tx_no)
WHERE i.customer_id IS NOT NULL AND l.sku IS NOT NULL
"""

# Maps each customer code or phone number to a single customer ID per tenant.
CUSTOMER_LOOKUP = """
SELECT tenant, identifier, first(customer_id ORDER BY customer_id <> identifier, customer_id) AS customer_id
FROM (SELECT tenant, customer_id, unnest([customer_id, phone1, phone2, phone3]) AS identifier FROM customer_master)
WHERE identifier <> '' GROUP BY tenant, identifier
"""

IDENTIFY_CUSTOMERS_SQL = f"""
SELECT r.call_id, r.tenant, d.customer_id
FROM ({calls("identify")}) r LEFT JOIN ({CUSTOMER_LOOKUP}) d ON d.tenant = r.tenant AND d.identifier = r.input_text
"""

PURCHASE_HISTORY_SQL = f"""
SELECT tenant, customer_id, sku, {widen_decimal("sum(qty)")} AS qty, count(DISTINCT tx_no) AS n_purchases,
       max(issued_at) AS last_purchase
FROM ({_SALES_LINES}) WHERE issued_at >= TIMESTAMP '2025-06-30 12:00:00' GROUP BY tenant, customer_id, sku
"""

CUSTOMER_ORDER_STATS_SQL = """
SELECT tenant, customer_id, count(tx_no) AS n_orders, max(issued_at) AS last_purchase, n_orders > 0 AS is_returning
FROM customer_master LEFT JOIN (SELECT * FROM invoices WHERE status <> 'A') USING (tenant, customer_id)
GROUP BY tenant, customer_id
"""

FAVOURITE_PRODUCTS_SQL = f"""
SELECT f.tenant, f.customer_id, f.sku, f.qty, f.price, coalesce(p.name, f.description) AS name, c.name AS category
FROM (SELECT tenant, i.customer_id, l.sku, {widen_decimal("sum(l.qty)")} AS qty, max(l.price) AS price,
             max(l.description) AS description
      FROM invoices i JOIN invoice_lines l USING (tenant, store, tx_no)
      WHERE i.status <> 'A' AND l.status <> 'A' AND i.customer_id IS NOT NULL AND l.sku IS NOT NULL
      GROUP BY tenant, i.customer_id, l.sku
      QUALIFY row_number() OVER (
          PARTITION BY tenant, i.customer_id
          ORDER BY sum(l.qty) DESC NULLS LAST, max(i.issued_at) DESC NULLS LAST, l.sku) = 1) f
LEFT JOIN products p ON p.tenant = f.tenant AND p.sku = f.sku
LEFT JOIN ({CATEGORIES}) c ON c.tenant = p.tenant AND c.category_id = p.category_id
"""

CUSTOMER_PROFILES_SQL = f"""
SELECT call_id, customer_id IS NOT NULL AS found, customer_id, coalesce(c.name, c.legal_name) AS name,
       coalesce(c.phone1, c.phone2, c.phone3) AS phone, n_orders, last_purchase, is_returning,
       f.sku AS favourite_sku, f.name AS favourite_name, f.price AS favourite_price, f.category AS favourite_category
FROM ({IDENTIFY_CUSTOMERS_SQL}) r
LEFT JOIN customer_master c USING (tenant, customer_id)
LEFT JOIN ({CUSTOMER_ORDER_STATS_SQL}) s USING (tenant, customer_id)
LEFT JOIN ({FAVOURITE_PRODUCTS_SQL}) f USING (tenant, customer_id)
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH requests AS (
    SELECT r.call_id, r.tenant, r.customer_id, c.cart_id, coalesce(r.store, c.store) AS store,
           CASE WHEN x.customer_id IS NULL THEN o.base_list ELSE x.recommend_list END AS list_id
    FROM ({calls("recommend")}) r
    LEFT JOIN carts c ON c.tenant = r.tenant AND c.cart_id = r.cart_id
    LEFT JOIN ({CUSTOMER_CONTEXTS_SQL}) x ON x.tenant = r.tenant AND x.customer_id = r.customer_id
    LEFT JOIN companies o ON o.tenant = r.tenant
    WHERE r.customer_id <> ''
)
SELECT r.call_id,
       (row_number() OVER (
           PARTITION BY r.call_id ORDER BY h.qty DESC NULLS LAST, h.last_purchase DESC, h.sku))::INTEGER AS position,
       h.sku, p.name, c.name AS category, b.name AS brand, u.name AS unit, l.price, s.stock, i.image, h.n_purchases,
       h.last_purchase
FROM requests r
JOIN ({PURCHASE_HISTORY_SQL}) h ON h.tenant = r.tenant AND h.customer_id = r.customer_id
JOIN products p ON p.tenant = h.tenant AND p.sku = h.sku
JOIN ({PRODUCT_IMAGES_SQL}) i ON i.tenant = p.tenant AND i.sku = p.sku
JOIN ({CATEGORIES}) c ON c.tenant = p.tenant AND c.category_id = p.category_id
JOIN ({BRANDS}) b ON b.tenant = p.tenant AND b.brand_id = p.brand_id
JOIN ({UNITS}) u ON u.tenant = p.tenant AND u.unit_id = p.unit_id
JOIN ({STOCK_ON_HAND_SQL}) s ON s.tenant = p.tenant AND s.sku = p.sku AND s.store = r.store
JOIN ({LIST_PRICES_SQL}) l ON l.tenant = p.tenant AND l.sku = p.sku AND l.list_id = r.list_id
ANTI JOIN cart_lines held ON held.cart_id = r.cart_id AND held.sku = h.sku
WHERE p.active = 'S' AND s.in_stock
QUALIFY position <= 5
"""

RECOMMENDATION_BACKTEST_SQL = f"""
WITH sold AS ({_SALES_LINES}), recommended AS (
    SELECT tenant, customer_id, sku, (row_number() OVER (
        PARTITION BY tenant, customer_id
        ORDER BY sum(qty) DESC NULLS LAST, max(issued_at) DESC, sku))::INTEGER AS position
    FROM sold WHERE issued_at >= TIMESTAMP '2025-04-01' AND issued_at < TIMESTAMP '2026-04-01'
    GROUP BY tenant, customer_id, sku QUALIFY position <= 5
), bought AS (
    SELECT DISTINCT tenant, customer_id, sku, true AS is_hit
    FROM sold WHERE issued_at >= TIMESTAMP '2026-04-01' AND issued_at < TIMESTAMP '2026-06-30'
)
SELECT tenant, position, count(*) AS n_recommended, count(is_hit) AS n_hits, n_hits / n_recommended AS hit_rate
FROM recommended LEFT JOIN bought USING (tenant, customer_id, sku) GROUP BY tenant, position
"""
