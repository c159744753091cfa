"""DuckDB SQL reference queries for the search jobs. Each request is matched by a full scan of its catalog."""

from abasto.plans.catalog_sql import CUSTOMER_CONTEXTS_SQL, sellable_products_sql
from abasto.plans.promotions_sql import (
    PROMO_LABELS_COMPACT_SQL,
    PROMO_LABELS_DETAILED_SQL,
)
from abasto.plans.shared_sql import calls, strip_accents

_PAGE = """
CASE WHEN regexp_full_match(trim(page, ' '), '[0-9]{1,9}') THEN greatest(trim(page, ' ')::INTEGER, 1) ELSE 1 END
"""
_REQUESTS = f"SELECT call_id, tenant, customer_id, store, input_text, {_PAGE} AS page FROM ({calls('search_products')})"
_TOKENS = """
[CASE WHEN length(w) >= 5 AND w LIKE '%es' THEN w[:-3] WHEN length(w) >= 4 AND w LIKE '%s' THEN w[:-2] ELSE w END
 FOR w IN string_split(query, ' ') IF length(w) >= 3]
"""


def _soundex(text_expr: str) -> str:
    """Build an expression for the American Soundex code of the leading letters, or null if there are none.

    Vowels are encoded as 0, and h and w as 7; both placeholders are dropped from the final code.
    """
    word = f"regexp_extract({strip_accents(text_expr)}, '^[a-z]*')"
    digits = (
        f"translate({word}, 'abcdefghijklmnopqrstuvwxyz', '01230127022455012623017202')"
    )
    digits_without_hw = f"({digits}[1] || replace({digits}[2:], '7', ''))"
    consonant_runs = f"list_filter(regexp_extract_all({digits_without_hw}, '0+|1+|2+|3+|4+|5+|6+|7')[2:], lambda run: run[1] <> '0')"
    return f"nullif({word}[1], '') || (coalesce(array_to_string([run[1] FOR run IN {consonant_runs}], ''), '') || '000')[:3]"


def _scored_matches_sql(requests: str) -> str:
    enriched_requests = f"""
    SELECT r.call_id, r.tenant, x.customer_id, r.page, coalesce(x.store, r.store) AS store, x.profile_id,
           CASE WHEN x.customer_id IS NULL THEN o.base_list ELSE x.catalog_list END AS list_id,
           lower(coalesce(r.input_text, '')) AS query
    FROM ({requests}) r
    LEFT JOIN ({CUSTOMER_CONTEXTS_SQL}) x ON x.tenant = r.tenant AND x.customer_id = nullif(r.customer_id, '')
    LEFT JOIN companies o ON o.tenant = r.tenant
    """
    return f"""
    WITH pairs AS ({sellable_products_sql(f"SELECT *, {_TOKENS} AS tokens, {_soundex('query')} AS query_sound FROM ({enriched_requests})")}),
    sounds AS (SELECT search_text, {_soundex("search_text[:60]")} AS sound
               FROM (SELECT DISTINCT search_text FROM pairs))
    SELECT pairs.*, len(tokens)::INTEGER AS n_tokens,
           CASE WHEN len(tokens) = 0 THEN contains(search_text, query)::INTEGER
                ELSE len([t FOR t IN tokens IF contains(search_text, t)]) END::INTEGER AS hits,
           len([i FOR i IN [1, 2, 3, 4] IF sound[i] = query_sound[i]])::INTEGER AS score
    FROM pairs JOIN sounds USING (search_text)
    """


def search_pages(requests: str) -> str:
    """Build a query that returns the requested page of results for each row of ``requests``.

    ``requests`` must provide ``call_id``, ``tenant``, ``customer_id``, ``store``, ``input_text`` and ``page``.
    """
    return f"""
    SELECT m.call_id, position, page, total, m.sku, name, category, brand, unit, gross_price,
           floor(stock)::BIGINT AS stock, image, l.label AS promo_label, hits, hits > 0 AND hits = n_tokens AS is_exact
    FROM (SELECT *, count(*) OVER (PARTITION BY call_id) AS total,
                 (row_number() OVER (
                     PARTITION BY call_id ORDER BY hits DESC, score DESC, name, sku))::INTEGER AS position
          FROM (SELECT * FROM ({_scored_matches_sql(requests)})
                QUALIFY hits > 0 OR score >= 3 AND max(hits) OVER (PARTITION BY call_id) = 0)) m
    LEFT JOIN ({PROMO_LABELS_DETAILED_SQL}) l USING (tenant, customer_id, sku)
    WHERE (position + 4) // 5 = page
    """


def page_summaries_sql(requests: str) -> str:
    return f"""
    SELECT call_id, count(p.sku)::INTEGER AS n_found, coalesce(max(p.total), 0) AS total,
           coalesce(max(p.page), 1) AS page, coalesce(max(p.position) < max(p.total), false) AS has_more,
           CASE WHEN has_more THEN max(p.page) + 1 END AS next_page,
           CASE WHEN n_found = 0 THEN 'ninguna' WHEN bool_or(p.is_exact) THEN 'exacta' ELSE 'similar' END AS match_kind,
           coalesce(list(p.sku ORDER BY p.position) FILTER (p.sku IS NOT NULL), []) AS skus
    FROM (SELECT call_id FROM ({requests})) LEFT JOIN ({search_pages(requests)}) p USING (call_id)
    GROUP BY call_id
    """


def product_lists_sql(requests: str) -> str:
    return f"""
    SELECT call_id, string_agg(concat_ws(chr(10),
        ((position - 1) % 5 + 1) || '. *' || name || '* — ' || coalesce(unit, '') || ' — *Q' || gross_price || '*',
        array_to_string([CASE WHEN line LIKE '%:' THEN '   🎁 ' ELSE '      - ' END || line
                         FOR line IN string_split(promo_label, chr(10))], chr(10))
    ), chr(10) ORDER BY position) AS message
    FROM ({search_pages(requests)}) GROUP BY call_id
    """


SEARCH_TOKENS_SQL = f"""
SELECT *, {_TOKENS} AS tokens FROM (SELECT call_id, lower(coalesce(input_text, '')) AS query FROM ({_REQUESTS}))
"""
TOKEN_MATCHES_SQL = f"""
SELECT call_id, sku, n_tokens, hits, hits = n_tokens AS is_exact FROM ({_scored_matches_sql(_REQUESTS)}) WHERE hits > 0
"""
PHONETIC_MATCHES_SQL = f"SELECT call_id, sku, score FROM ({_scored_matches_sql(_REQUESTS)}) WHERE score >= 3"
SEARCH_PRODUCTS_SQL = search_pages(_REQUESTS)
SEARCH_RESULT_PAGES_SQL = page_summaries_sql(_REQUESTS)
RENDER_PRODUCT_LISTS_SQL = product_lists_sql(_REQUESTS)

RENDER_PRODUCT_CARDS_SQL = rf"""
SELECT call_id, count(*)::INTEGER AS n_cards, concat_ws(chr(10),
    '[SEND_PRODUCTS]',
    string_agg(array_to_string([regexp_replace(coalesce(v, ''), '[|\r\n]', ' ', 'g')
                                FOR v IN [sku, name, gross_price::VARCHAR, image, '']], '|'),
               chr(10) ORDER BY position),
    '[/SEND_PRODUCTS]') AS message
FROM ({SEARCH_PRODUCTS_SQL}) GROUP BY call_id
"""

_PROMOTION_REQUESTS = f"""
SELECT r.call_id, r.tenant, r.customer_id, r.store, x.catalog_list AS list_id, x.profile_id, {_PAGE} AS page
FROM ({calls("search_promotions")}) r
JOIN ({CUSTOMER_CONTEXTS_SQL}) x ON x.tenant = r.tenant AND x.customer_id = nullif(r.customer_id, '')
"""
SEARCH_PROMOTIONS_SQL = f"""
SELECT call_id, (row_number() OVER (PARTITION BY call_id ORDER BY name NULLS FIRST, sku))::INTEGER AS position, page,
       count(*) OVER (PARTITION BY call_id) AS total, page::BIGINT * 5 < total AS has_more, sku, name, unit,
       gross_price, floor(stock)::BIGINT AS stock, image, label AS promo_label
FROM ({sellable_products_sql(_PROMOTION_REQUESTS)}) JOIN ({PROMO_LABELS_COMPACT_SQL}) USING (tenant, customer_id, sku)
QUALIFY (position + 4) // 5 = page
"""

UNMET_SEARCHES_SQL = f"""
SELECT tenant, trim(regexp_replace(lower(coalesce(input_text, '')), ' +', ' ', 'g'), ' ') AS term, count(*) AS n_calls,
       count(*) FILTER (is_met IS NOT TRUE) AS n_unmet, count(*) FILTER (NOT is_met AND sounds_alike) AS n_rescued,
       count(DISTINCT nullif(customer_id, '')) FILTER (is_met IS NOT TRUE) AS n_customers
FROM ({_REQUESTS})
LEFT JOIN (SELECT call_id, max(hits) > 0 AS is_met, max(score) >= 3 AS sounds_alike
           FROM ({_scored_matches_sql(_REQUESTS)}) GROUP BY call_id) USING (call_id)
WHERE tenant IS NOT NULL GROUP BY tenant, term HAVING n_unmet > 0
"""
