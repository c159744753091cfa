"""DuckDB SQL reference queries for the catalog jobs."""

from abasto.plans.shared_sql import calls, entries, widen_decimal

PRICES = entries("products", "prices", "tenant", "sku")
CATEGORIES = entries("companies", "categories", "tenant")
BRANDS = entries("companies", "brands", "tenant")
UNITS = entries("companies", "units", "tenant")
_PRICE_LISTS = entries("companies", "price_lists", "tenant")
_ROUTES = entries("customer_master", "routes", "tenant", "customer_id")

CUSTOMER_CONTEXTS_SQL = f"""
SELECT c.tenant, c.customer_id, r.store, r.profile_id,
       CASE WHEN own.active = 'S' THEN c.list_id ELSE 'P1' END AS catalog_list,
       CASE WHEN c.active = 'S' AND alt.list_id IS NOT NULL AND coalesce(alt.active, 'S') = 'S'
            THEN c.alt_list_id ELSE o.base_list END AS recommend_list
FROM customer_master c
LEFT JOIN (SELECT tenant, customer_id,
                  first(store ORDER BY route_id, store) FILTER (store IS NOT NULL) AS store,
                  first(profile_id ORDER BY route_id, profile_id NULLS FIRST) AS profile_id
           FROM ({_ROUTES}) WHERE route_id IS NOT NULL GROUP BY tenant, customer_id) r
       ON r.tenant = c.tenant AND r.customer_id = c.customer_id
LEFT JOIN companies o ON o.tenant = c.tenant
LEFT JOIN ({_PRICE_LISTS}) own ON own.tenant = c.tenant AND own.list_id = c.list_id
LEFT JOIN ({_PRICE_LISTS}) alt ON alt.tenant = c.tenant AND alt.list_id = c.alt_list_id
"""

STOCK_ON_HAND_SQL = f"""
SELECT tenant, store, sku, count(*) AS n_lots, {widen_decimal("coalesce(sum(qty), 0)")} AS stock, stock > 0 AS in_stock
FROM inventory GROUP BY tenant, store, sku
"""

LIST_PRICES_SQL = f"""
SELECT tenant, sku, list_id, unit_id, price,
       round({widen_decimal("price")} * (1 + coalesce(tax_rate, 0.12)), 2)::DECIMAL(18,2) AS gross_price
FROM ({PRICES}) p LEFT JOIN companies USING (tenant)
WHERE price > 0
QUALIFY row_number() OVER (PARTITION BY tenant, sku, list_id ORDER BY unit_id) = 1
"""

PRODUCT_IMAGES_SQL = f"""
SELECT tenant, sku, min(i.url) AS image, count(i.url)::INTEGER AS n_images
FROM products
LEFT JOIN (SELECT * FROM ({entries("products", "images", "tenant", "sku")}) WHERE active = 'S') i USING (tenant, sku)
GROUP BY tenant, sku
"""


def sellable_products_sql(contexts_sql: str) -> str:
    """Build a query joining each ``contexts_sql`` row (tenant, store, price list, portfolio) to its sellable products."""
    return f"""
    SELECT x.*, p.sku, p.name, c.name AS category, b.name AS brand, u.name AS unit, l.gross_price, s.stock, i.image,
           lower(p.name || ' ' || coalesce(c.name, '') || ' ' || coalesce(b.name, '')) AS search_text
    FROM ({contexts_sql}) x
    JOIN ({STOCK_ON_HAND_SQL}) s ON s.tenant = x.tenant AND s.store = x.store
    JOIN products p ON p.tenant = s.tenant AND p.sku = s.sku
    JOIN ({PRODUCT_IMAGES_SQL}) i ON i.tenant = p.tenant AND i.sku = p.sku
    JOIN ({LIST_PRICES_SQL}) l ON l.tenant = p.tenant AND l.sku = p.sku AND l.list_id = x.list_id
    JOIN ({CATEGORIES}) c ON c.tenant = p.tenant AND c.category_id = p.category_id
    JOIN ({BRANDS}) b ON b.tenant = p.tenant AND b.brand_id = p.brand_id
    LEFT JOIN ({UNITS}) u ON u.tenant = l.tenant AND u.unit_id = l.unit_id
    WHERE s.in_stock AND p.active = 'S' AND (x.profile_id IS NULL OR list_contains(p.profiles, x.profile_id))
    """


_CONTEXTS = f"""
SELECT tenant, store, catalog_list AS list_id, profile_id, count(*) AS n_customers
FROM ({CUSTOMER_CONTEXTS_SQL}) WHERE store IS NOT NULL GROUP BY ALL
"""

SELLABLE_CATALOG_SQL = sellable_products_sql(
    f"SELECT * EXCLUDE (n_customers) FROM ({_CONTEXTS})"
)

HIDDEN_PORTFOLIO_PRODUCTS_SQL = f"""
SELECT x.tenant, x.store, x.list_id, x.profile_id, p.sku,
       CASE WHEN p.active IS DISTINCT FROM 'S' THEN 'inactive'
            WHEN c.tenant IS NULL OR b.tenant IS NULL THEN 'unclassified'
            WHEN l.tenant IS NULL THEN 'no_price' ELSE 'no_stock' END AS reason,
       x.n_customers
FROM ({_CONTEXTS}) x
JOIN products p ON p.tenant = x.tenant AND list_contains(p.profiles, x.profile_id)
LEFT JOIN ({CATEGORIES}) c ON c.tenant = p.tenant AND c.category_id = p.category_id
LEFT JOIN ({BRANDS}) b ON b.tenant = p.tenant AND b.brand_id = p.brand_id
LEFT JOIN ({LIST_PRICES_SQL}) l ON l.tenant = p.tenant AND l.sku = p.sku AND l.list_id = x.list_id
ANTI JOIN ({SELLABLE_CATALOG_SQL}) s
       ON s.tenant = x.tenant AND s.store = x.store AND s.list_id = x.list_id AND s.profile_id = x.profile_id
      AND s.sku = p.sku
"""

LIST_CATEGORIES_SQL = f"""
SELECT r.call_id, c.name AS category,
       (row_number() OVER (PARTITION BY r.call_id ORDER BY count(*) DESC, c.name))::INTEGER AS position,
       count(*) AS n_products, min(e.price) AS min_price, max(e.price) AS max_price
FROM ({calls("list_categories")}) r
JOIN ({CUSTOMER_CONTEXTS_SQL}) x ON x.tenant = r.tenant AND x.customer_id = nullif(r.customer_id, '')
JOIN ({STOCK_ON_HAND_SQL}) s ON s.tenant = x.tenant AND s.store = x.store
JOIN products p ON p.tenant = s.tenant AND p.sku = s.sku
JOIN ({CATEGORIES}) c ON c.tenant = p.tenant AND c.category_id = p.category_id
JOIN ({PRICES}) e ON e.tenant = p.tenant AND e.sku = p.sku AND e.list_id = x.catalog_list
WHERE s.in_stock AND p.active = 'S' AND c.name <> '' AND e.price > 0
  AND (x.profile_id IS NULL OR list_contains(p.profiles, x.profile_id))
GROUP BY r.call_id, c.name
"""
