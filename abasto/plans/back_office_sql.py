"""DuckDB SQL reference queries for the back-office jobs."""

from abasto.plans.catalog_sql import LIST_PRICES_SQL, PRICES
from abasto.plans.promotions_sql import ASSIGNMENTS, TARGETS
from abasto.plans.shared_sql import NOW, calls, entries, to_money

INSERT_MISSING_PRICES_SQL = f"""
SELECT *, false AS is_new FROM ({PRICES})
UNION ALL
SELECT tenant, sku, list_id, '00001', first(unit_price ORDER BY call_id), 1, true
FROM ({calls("add_price")}) SEMI JOIN products USING (tenant, sku) ANTI JOIN ({PRICES}) USING (tenant, sku, list_id)
WHERE list_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY tenant, sku, list_id
"""

BACKFILL_PRICES_SQL = f"""
SELECT DISTINCT p.tenant, p.sku, r.list_id, '00001' AS unit_id, base.price, {to_money("1")} AS factor
FROM ({calls("backfill_prices")}) r
JOIN products p ON p.tenant = r.tenant AND list_contains(p.profiles, r.setup.profile_id)
JOIN ({LIST_PRICES_SQL}) base ON base.tenant = p.tenant AND base.sku = p.sku AND base.list_id = 'P1'
ANTI JOIN ({PRICES}) e ON e.tenant = p.tenant AND e.sku = p.sku AND e.list_id = r.list_id
WHERE r.list_id IS NOT NULL
"""

ENABLE_PRODUCTS_SQL = f"""
SELECT r.tenant, r.sku, 'price' AS addition, r.list_id, base.unit_id, NULL::BIGINT AS profile_id,
       base.price, base.factor
FROM ({calls("enable_product")}) r
JOIN ({PRICES}) base ON base.tenant = r.tenant AND base.sku = r.sku AND base.list_id = 'P1' AND base.price > 0
ANTI JOIN ({PRICES}) e ON e.tenant = r.tenant AND e.sku = r.sku AND e.list_id = r.list_id AND e.unit_id = base.unit_id
WHERE r.list_id IS NOT NULL
UNION
SELECT tenant, sku, 'portfolio', NULL, NULL, r.setup.profile_id, NULL, NULL
FROM ({calls("enable_product")}) r JOIN products p USING (tenant, sku)
WHERE r.setup.profile_id IS NOT NULL AND NOT list_contains(p.profiles, r.setup.profile_id)
"""

EXTEND_PROMOTIONS_SQL = f"""
SELECT promo_id, tenant, status, start_date, end_date AS old_end,
       CASE WHEN status = 1 AND end_date < DATE '2026-12-31' THEN DATE '2026-12-31' ELSE end_date END AS new_end,
       new_end IS DISTINCT FROM old_end AS changed
FROM promotions SEMI JOIN ({calls("extend_promo")}) USING (promo_id, tenant)
"""

LINK_PROMOTION_PRODUCTS_SQL = f"""
SELECT promo_id, sku, tenant, bool_and(is_new) AS is_new FROM (
    SELECT promo_id, unnest(skus) AS sku, tenant, false AS is_new FROM promotions
    UNION ALL
    SELECT promo_id, sku, tenant, true FROM ({calls("link_promo")}) SEMI JOIN promotions USING (promo_id, tenant))
WHERE sku IS NOT NULL GROUP BY promo_id, sku, tenant
"""

ENSURE_ASSIGNMENTS_SQL = f"""
WITH requests AS (SELECT * FROM ({calls("assign_promo")}) SEMI JOIN promotions USING (promo_id, tenant)),
firsts AS (
    SELECT promo_id, min(assignment_id) AS assignment_id
    FROM requests LEFT JOIN ({ASSIGNMENTS}) USING (promo_id) GROUP BY promo_id
), targets AS (
    SELECT promo_id, node_id, kind, false AS is_new FROM ({TARGETS}) SEMI JOIN firsts USING (promo_id, assignment_id)
    UNION ALL SELECT promo_id, setup.geo_node, 7, true FROM requests WHERE setup.geo_node IS NOT NULL
    UNION ALL SELECT promo_id, setup.segment_node, 13, true FROM requests WHERE setup.segment_node IS NOT NULL
)
SELECT promo_id, node_id, kind, assignment_id AS stored_assignment_id, bool_and(is_new) AS is_new
FROM targets JOIN firsts USING (promo_id) GROUP BY promo_id, node_id, kind, assignment_id
"""

CREATE_PROMOTIONS_SQL = f"""
WITH winners AS (
    SELECT * FROM ({calls("define_promo")}) r
    WHERE tenant IS NOT NULL AND input_text IS NOT NULL AND sku IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM promotions p WHERE p.tenant = r.tenant AND p.name = r.input_text)
    QUALIFY row_number() OVER (PARTITION BY tenant, input_text ORDER BY call_id) = 1
), highest AS (
    SELECT coalesce(max(TRY_CAST(regexp_extract(promo_id, '^[0-9]+$') AS HUGEINT)), 0) AS promo,
           coalesce(max(list_max([t.tier_id FOR t IN tiers] || [b.tier_id FOR b IN benefits])), 0) AS tier,
           coalesce(max(list_max([a.assignment_id FOR a IN assignments])), 0) AS assignment
    FROM promotions
)
SELECT tenant, input_text AS name, call_id, printf('%09d', (SELECT promo FROM highest) + serial) AS promo_id,
       (SELECT tier FROM highest) + serial AS tier_id, (SELECT assignment FROM highest) + serial AS assignment_id,
       DATE '2026-01-01' AS start_date, DATE '2026-12-31' AS end_date, 1 AS status, sku, setup.min_value,
       setup.max_value, setup.per_each, setup.kind, setup.pct, setup.free_qty,
       CASE WHEN setup.kind = 2 THEN sku END AS bonus_sku, setup.geo_node, setup.segment_node
FROM (SELECT *, row_number() OVER (ORDER BY call_id) AS serial FROM winners)
"""

ENABLE_CAPABILITIES_SQL = f"""
SELECT * REPLACE (
    is_editable_by_admin OR changed AS is_editable_by_admin,
    CASE WHEN changed THEN {NOW} ELSE updated_at END AS updated_at,
    CASE WHEN changed THEN 'SYSM' ELSE updated_by END AS updated_by)
FROM (SELECT *, capability_code IN ('VOICE_RECOGNITION', 'IMAGE_ANALYSIS') AND is_editable_by_admin IS FALSE AS changed
      FROM ({entries("companies", "capabilities", "tenant")}))
"""

PUBLISH_TABLE_SNAPSHOT_SQL = """
SELECT table_name, tenant, count(*) AS n_rows, sum(is_active::INTEGER)::BIGINT AS n_active FROM (
    SELECT 'customer_master' AS table_name, tenant, active IS NOT DISTINCT FROM 'S' AS is_active FROM customer_master
    UNION ALL SELECT 'products', tenant, active IS NOT DISTINCT FROM 'S' FROM products
    UNION ALL SELECT 'hierarchy_nodes', tenant, status IS NOT DISTINCT FROM 1 FROM hierarchy_nodes
    UNION ALL SELECT 'promotions', tenant, status IS NOT DISTINCT FROM 1 FROM promotions
    UNION ALL SELECT 'companies', tenant, NULL FROM companies
    UNION ALL SELECT 'inventory', tenant, NULL FROM inventory
    UNION ALL SELECT 'invoices', tenant, NULL FROM invoices
    UNION ALL SELECT 'invoice_lines', tenant, NULL FROM invoice_lines
    UNION ALL SELECT 'carts', tenant, NULL FROM carts
    UNION ALL SELECT 'cart_lines', tenant, NULL FROM cart_lines LEFT JOIN carts USING (cart_id))
GROUP BY table_name, tenant
"""
