"""DuckDB SQL reference queries for the promotion jobs."""

from abasto.plans.customers_sql import PURCHASE_HISTORY_SQL
from abasto.plans.shared_sql import (
    ACTIVE_PROMOTIONS,
    calls,
    entries,
    to_money,
    widen_decimal,
)

_TIERS = entries("promotions", "tiers", "promo_id")
_BENEFITS = entries("promotions", "benefits", "promo_id", "tenant")
_SKUS = "SELECT DISTINCT * FROM (SELECT promo_id, unnest(skus) AS sku FROM promotions)"
ASSIGNMENTS = entries("promotions", "assignments", "promo_id", "tenant")
TARGETS = entries(f"({ASSIGNMENTS})", "targets", "promo_id", "tenant", "assignment_id")

HIERARCHY_ANCESTORS_SQL = """
WITH RECURSIVE climb AS (
    SELECT tenant, node_id, node_id AS ancestor_id, parent_id, 0 AS depth FROM hierarchy_nodes WHERE status = 1
    UNION ALL
    SELECT c.tenant, c.node_id, n.node_id, n.parent_id, c.depth + 1
    FROM climb c JOIN hierarchy_nodes n ON n.tenant = c.tenant AND n.node_id = c.parent_id
    WHERE n.status = 1 AND c.depth < 10
)
SELECT tenant, node_id, ancestor_id, min(depth) AS depth FROM climb GROUP BY ALL
"""

HIERARCHY_DEFECTS_SQL = """
WITH RECURSIVE reached AS (
    SELECT tenant, node_id, node_id AS stop, parent_id, status FROM hierarchy_nodes
    UNION
    SELECT r.tenant, r.node_id, n.node_id, n.parent_id, n.status
    FROM reached r JOIN hierarchy_nodes n ON n.tenant = r.tenant AND n.node_id = r.parent_id
), paths AS (
    SELECT r.tenant, r.node_id, CAST(count(*) - 1 AS INTEGER) AS steps, bool_or(r.parent_id IS NULL) AS has_root,
           max(r.stop) FILTER (p.node_id IS NULL) AS top_node, bool_or(r.status IS DISTINCT FROM 1) AS has_inactive
    FROM reached r LEFT JOIN hierarchy_nodes p ON p.tenant = r.tenant AND p.node_id = r.parent_id
    GROUP BY r.tenant, r.node_id
)
SELECT tenant, node_id,
       CASE WHEN top_node IS NULL THEN 'cycle' WHEN has_root THEN 'root' ELSE 'dangling' END AS outcome, top_node,
       CASE WHEN top_node IS NOT NULL THEN steps END AS depth, depth > 10 AS too_deep, has_inactive
FROM paths
"""

ACTIVE_PROMOTION_RANGES_SQL = f"""
SELECT p.promo_id, p.tenant,
       min(t.min_value) FILTER (t.is_monetary IS NOT TRUE) AS lo,
       max(coalesce(t.max_value, 0)) FILTER (t.tier_id IS NOT NULL AND t.is_monetary IS NOT TRUE) AS hi,
       first(t.per_each ORDER BY t.min_value NULLS FIRST, t.tier_id) FILTER (t.per_each > 0) AS per_each
FROM ({ACTIVE_PROMOTIONS}) p LEFT JOIN ({_TIERS}) t USING (promo_id)
GROUP BY p.promo_id, p.tenant
"""

_TARGET_MATCHES = f"""
SELECT c.tenant, c.customer_id, t.promo_id, t.assignment_id,
       bool_or(a.node_id = c.geo_node) AS by_geography,
       bool_or(a.node_id = c.segment_node AND t.kind = 13) AS by_segment
FROM (SELECT *, unnest([geo_node, segment_node]) AS own_node FROM customer_master WHERE active = 'S') c
JOIN ({HIERARCHY_ANCESTORS_SQL}) a ON a.tenant = c.tenant AND a.node_id = c.own_node
JOIN ({TARGETS}) t ON t.tenant = c.tenant AND t.node_id = a.ancestor_id
GROUP BY c.tenant, c.customer_id, t.promo_id, t.assignment_id
"""


def _targeted_promotions_sql(
    target_predicate: str, customer_promo_predicate: str
) -> str:
    return f"""
    SELECT r.tenant, r.customer_id, r.promo_id
    FROM (SELECT tenant, customer_id, promo_id FROM ({_TARGET_MATCHES}) h
          WHERE {target_predicate} AND promo_id IN (SELECT promo_id FROM promotions WHERE customer_id IS NULL)
          UNION
          SELECT tenant, customer_id, promo_id FROM promotions WHERE {customer_promo_predicate}) r
    JOIN customer_master c ON c.tenant = r.tenant AND c.customer_id = r.customer_id
    JOIN ({ACTIVE_PROMOTIONS}) p ON p.promo_id = r.promo_id
    WHERE p.territory IS NULL OR p.territory = c.territory
    """


DISPLAYABLE_PROMOTIONS_SQL = _targeted_promotions_sql("true", "true")
ELIGIBLE_PROMOTIONS_SQL = _targeted_promotions_sql(
    f"""by_geography AND (by_segment OR NOT EXISTS (
            SELECT 1 FROM ({TARGETS}) s
            WHERE s.promo_id = h.promo_id AND s.assignment_id = h.assignment_id
              AND s.kind = 13 AND s.node_id IS NOT NULL))""",
    "len(assignments) > 0",
)


def _sale_lines_sql(lines_table: str) -> str:
    return f"""
    SELECT l.cart_id, l.line_id, l.sku, l.qty, l.line_subtotal, c.tenant, c.customer_id
    FROM {lines_table} l JOIN carts c USING (cart_id) WHERE l.line_type = 'SALE'
    """


def _match_tiers_sql(sale_lines: str) -> str:
    return f"""
    SELECT l.*, t.*, CASE WHEN t.is_monetary THEN l.line_subtotal ELSE l.qty END AS pivot_value
    FROM ({sale_lines}) l
    JOIN ({ELIGIBLE_PROMOTIONS_SQL}) e ON e.tenant = l.tenant AND e.customer_id = nullif(l.customer_id, '')
    JOIN ({_SKUS}) s ON s.promo_id = e.promo_id AND s.sku = l.sku
    JOIN ({_TIERS}) t ON t.promo_id = e.promo_id
    WHERE pivot_value >= t.min_value AND (t.max_value IS NULL OR pivot_value <= t.max_value)
    """


def cart_tier_matches_sql(lines_table: str = "cart_lines") -> str:
    """Build a query that joins each SALE line in ``lines_table`` to every tier it qualifies for."""
    return _match_tiers_sql(_sale_lines_sql(lines_table))


_DISCOUNT = to_money(f"{widen_decimal('m.line_subtotal')} * b.pct * 0.01")
# Scale both operands to integer ten-thousandths, so rounding error cannot put a whole quotient just below an integer.
_FREE_UNITS = to_money(
    f"floor(({widen_decimal('m.pivot_value')} * 10000)::BIGINT / ({widen_decimal('m.per_each')} * 10000)::BIGINT)::BIGINT * b.free_qty"
)
_HIGHEST_TIER = "row_number() OVER (PARTITION BY {line}, promo_id ORDER BY min_value DESC, tier_id) = 1"


def discounts(tier_matches: str) -> str:
    return f"""
    SELECT m.cart_id, m.line_id, 1 AS discount_seq, m.promo_id, b.pct, {_DISCOUNT} AS amount, p.name AS note,
           'P' AS state
    FROM ({tier_matches}) m
    JOIN ({_BENEFITS}) b ON b.promo_id = m.promo_id AND (b.tier_id IS NULL OR b.tier_id = m.tier_id)
    JOIN promotions p ON p.promo_id = m.promo_id
    WHERE b.kind = 1 AND b.pct > 0
    QUALIFY row_number() OVER (PARTITION BY m.cart_id, m.line_id ORDER BY b.pct DESC, m.promo_id) = 1
    """


def bonuses(tier_matches: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT m.cart_id, m.line_id, m.promo_id, b.bonus_sku,
               CASE WHEN m.per_each > 0 THEN {_FREE_UNITS} END AS bonus_qty
        FROM (SELECT *, {_HIGHEST_TIER.format(line="cart_id, line_id")} AS is_highest FROM ({tier_matches})) m
        JOIN ({_BENEFITS}) b ON b.promo_id = m.promo_id
        WHERE b.kind = 2 AND b.free_qty > 0 AND (b.tier_id = m.tier_id OR b.tier_id IS NULL AND m.is_highest))
    WHERE bonus_qty >= 1
    QUALIFY row_number() OVER (
        PARTITION BY cart_id, line_id ORDER BY bonus_qty DESC, bonus_sku NULLS FIRST, promo_id) = 1
    """


def _previews_sql(tier_matches: str, line_key: str) -> str:
    return f"""
    SELECT DISTINCT {line_key}, m.promo_id, b.kind, b.pct, b.bonus_sku, b.free_qty,
           coalesce(p.public_description, p.description) AS description, m.min_value, m.max_value, m.per_each,
           CASE WHEN b.kind = 2 AND m.per_each > 0 THEN {_FREE_UNITS} ELSE 0 END AS bonus_qty,
           CASE WHEN b.kind = 1 AND m.line_subtotal > 0 THEN {_DISCOUNT} ELSE 0 END AS discount_amount,
           g.name AS bonus_name, list_min([i.url FOR i IN g.images IF i.active = 'S']) AS bonus_image
    FROM (SELECT * FROM ({tier_matches}) QUALIFY {_HIGHEST_TIER.format(line=line_key)}) m
    JOIN ({_BENEFITS}) b ON b.promo_id = m.promo_id AND b.tier_id = m.tier_id
    JOIN promotions p ON p.promo_id = m.promo_id
    LEFT JOIN products g ON g.tenant = m.tenant AND g.sku = b.bonus_sku
    """


MATCH_TIERS_SQL = f"""
SELECT cart_id, line_id, promo_id, tier_id, pivot_value, min_value, max_value FROM ({cart_tier_matches_sql()})
"""
BEST_TIERS_SQL = f"SELECT * FROM ({MATCH_TIERS_SQL}) QUALIFY {_HIGHEST_TIER.format(line='cart_id, line_id')}"
BEST_DISCOUNTS_SQL = discounts(cart_tier_matches_sql())
BEST_BONUSES_SQL = bonuses(cart_tier_matches_sql())
PREVIEW_CART_PROMOTIONS_SQL = _previews_sql(cart_tier_matches_sql(), "cart_id, line_id")

_PREVIEWED_LINES = f"""
SELECT call_id, tenant, customer_id, sku, coalesce(qty, 0) AS qty, {to_money("0")} AS line_subtotal
FROM ({calls("preview_sku")})
"""
PREVIEW_SKU_PROMOTIONS_SQL = _previews_sql(
    _match_tiers_sql(_PREVIEWED_LINES), "call_id"
)

PREVIEW_APPLIED_GAPS_SQL = f"""
SELECT cart_id, line_id, l.sku, coalesce(v.pct, 0)::DECIMAL(9,4) AS preview_pct,
       coalesce(d.pct, 0)::DECIMAL(9,4) AS applied_pct,
       coalesce(v.bonus_qty, 0) AS preview_bonus, coalesce(b.bonus_qty, 0) AS applied_bonus
FROM ({_sale_lines_sql("cart_lines")}) l
LEFT JOIN (SELECT cart_id, line_id, max(pct) FILTER (kind = 1 AND pct > 0) AS pct,
                  max(bonus_qty) FILTER (kind = 2 AND bonus_qty > 0) AS bonus_qty
           FROM ({PREVIEW_CART_PROMOTIONS_SQL}) GROUP BY cart_id, line_id) v USING (cart_id, line_id)
LEFT JOIN ({BEST_DISCOUNTS_SQL}) d USING (cart_id, line_id)
LEFT JOIN ({BEST_BONUSES_SQL}) b USING (cart_id, line_id)
WHERE preview_pct <> applied_pct OR preview_bonus <> applied_bonus
"""


def _labels_sql(
    discount_expr: str, bonus_expr: str, after_heading: str, between_items: str
) -> str:
    return f"""
    WITH wordings AS (
        SELECT r.promo_id, b.kind, CASE WHEN b.kind = 1 THEN b.pct END AS pct, r.lo, r.hi,
               ' (' || round(r.lo)::BIGINT || '-' || round(r.hi)::BIGINT || ' u)' AS closed_range,
               CASE WHEN regexp_full_match(r.hi::VARCHAR, '99999+[.]0000')
                    THEN ' (' || round(r.lo)::BIGINT || ' o mas u)' ELSE closed_range END AS any_range,
               'por cada ' || round(r.per_each)::BIGINT || ' lleva ' || b.free_qty || ' gratis'
                   || coalesce(' de ' || trim(g.name, ' '), '') AS free_goods
        FROM ({ACTIVE_PROMOTION_RANGES_SQL}) r
        JOIN ({_BENEFITS}) b ON b.promo_id = r.promo_id
        LEFT JOIN products g ON g.tenant = r.tenant AND g.sku = b.bonus_sku
        WHERE b.kind = 1 AND b.pct > 0 OR b.kind = 2 AND b.free_qty > 0
    ), items AS (
        SELECT DISTINCT d.tenant, d.customer_id, s.sku, w.kind, w.pct,
               CASE WHEN w.kind = 1 THEN {discount_expr} ELSE {bonus_expr} END AS item
        FROM ({DISPLAYABLE_PROMOTIONS_SQL}) d JOIN ({_SKUS}) s USING (promo_id) JOIN wordings w USING (promo_id)
    )
    SELECT tenant, customer_id, sku, concat_ws(chr(10),
        'Descuentos:' || {after_heading} || string_agg(item, {between_items} ORDER BY pct DESC, item) FILTER (kind = 1),
        'Bonus:' || {after_heading} || string_agg(item, {between_items} ORDER BY item) FILTER (kind = 2)) AS label
    FROM items WHERE item IS NOT NULL GROUP BY tenant, customer_id, sku
    """


PROMO_LABELS_DETAILED_SQL = _labels_sql(
    "rtrim(rtrim(pct::VARCHAR, '0'), '.') || '%' || any_range",
    "free_goods || coalesce(any_range, '')",
    after_heading="chr(10)",
    between_items="chr(10)",
)
PROMO_LABELS_COMPACT_SQL = _labels_sql(
    "round(pct)::BIGINT || '%' || coalesce(closed_range, '')",
    "free_goods",
    after_heading="' '",
    between_items="', '",
)

PROMOTION_COST_REPORT_SQL = f"""
WITH matches AS ({cart_tier_matches_sql()}), wins AS (
    SELECT cart_id, promo_id, true AS is_discount, amount FROM ({discounts("FROM matches")})
    UNION ALL
    SELECT cart_id, promo_id, false, bonus_qty FROM ({bonuses("FROM matches")})
)
SELECT p.promo_id, p.tenant,
       (SELECT count(DISTINCT (cart_id, line_id)) FROM matches m WHERE m.promo_id = p.promo_id) AS n_matched,
       count(*) FILTER (is_discount) AS n_discounted,
       {widen_decimal("coalesce(sum(amount) FILTER (is_discount), 0)")} AS discount_total,
       count(*) FILTER (NOT is_discount) AS n_bonused,
       {widen_decimal("coalesce(sum(amount) FILTER (NOT is_discount), 0)")} AS free_units,
       count(DISTINCT cart_id) AS n_carts, count(DISTINCT c.customer_id) AS n_customers
FROM ({ACTIVE_PROMOTIONS}) p LEFT JOIN wins USING (promo_id) LEFT JOIN carts c USING (cart_id)
GROUP BY p.promo_id, p.tenant
"""

PROMOTION_REACH_ESTIMATE_SQL = f"""
SELECT p.promo_id, p.tenant, count(DISTINCT e.customer_id) AS reach, count(DISTINCT h.customer_id) AS buyers
FROM ({ACTIVE_PROMOTIONS}) p
LEFT JOIN ({ELIGIBLE_PROMOTIONS_SQL}) e ON e.promo_id = p.promo_id
LEFT JOIN ({_SKUS}) s ON s.promo_id = p.promo_id
LEFT JOIN ({PURCHASE_HISTORY_SQL}) h ON h.tenant = e.tenant AND h.customer_id = e.customer_id AND h.sku = s.sku
GROUP BY p.promo_id, p.tenant
"""

SHOWN_NOT_APPLIED_PROMOTIONS_SQL = f"""
SELECT d.promo_id, d.tenant, count(*) AS n_shown, count(e.promo_id) AS n_eligible, n_shown - n_eligible AS n_gap,
       any_value(CASE WHEN len(p.assignments) = 0 THEN 'no_assignment' ELSE 'targets' END) AS reason,
       min(d.customer_id) FILTER (e.promo_id IS NULL) AS first_customer
FROM ({DISPLAYABLE_PROMOTIONS_SQL}) d
JOIN promotions p ON p.promo_id = d.promo_id
LEFT JOIN ({ELIGIBLE_PROMOTIONS_SQL}) e ON e.promo_id = d.promo_id AND e.customer_id = d.customer_id
GROUP BY d.promo_id, d.tenant HAVING n_gap > 0
"""
