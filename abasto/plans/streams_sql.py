"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from abasto.plans.chat_sql import MESSAGES, PARSE_TRANSCRIPTS_SQL
from abasto.plans.customers_sql import CUSTOMER_LOOKUP, PURCHASE_HISTORY_SQL
from abasto.plans.search_sql import page_summaries_sql, product_lists_sql
from abasto.plans.shared_sql import strip_accents

ROUTE_INBOUND_MESSAGES_SQL = MESSAGES
STREAM_PURCHASE_HISTORY_SQL = PURCHASE_HISTORY_SQL

STREAM_SESSION_MEMORY_SQL = f"""
SELECT tenant, sender, (row_number() OVER (PARTITION BY tenant, sender ORDER BY event_id))::INTEGER AS position,
       event_id, message_type, body
FROM (SELECT * FROM ({MESSAGES}) QUALIFY row_number() OVER (PARTITION BY tenant, sender ORDER BY event_id DESC) <= 30)
"""

_REQUESTS = f"""
WITH texts AS (
    SELECT event_id, m.tenant, sender, d.customer_id,
           trim(regexp_replace(lower(coalesce(body, transcript)), '[^a-z0-9áéíóúüñ]+', ' ', 'g')) AS words,
           {strip_accents("words")} AS plain
    FROM ({MESSAGES}) m
    LEFT JOIN (SELECT * FROM ({PARSE_TRANSCRIPTS_SQL}) WHERE ok) USING (event_id)
    LEFT JOIN ({CUSTOMER_LOOKUP}) d ON d.tenant = m.tenant AND d.identifier = m.sender
    WHERE words IS NOT NULL
), intents AS (
    SELECT *, CASE WHEN plain LIKE 'busco _%' THEN words[7:] WHEN plain LIKE 'necesito _%' THEN words[10:]
                   WHEN plain LIKE 'a ver tus _%' THEN words[11:] WHEN plain LIKE 'que _% tienes' THEN words[5:-8]
              END AS product,
           CASE WHEN customer_id IS NULL THEN 'unidentified'
                WHEN plain IN ('que tienes', 'que hay', 'dejame ver') THEN 'categories'
                WHEN plain IN ('promociones', 'ofertas', 'descuentos', 'rebajas', 'que tenes en promo',
                               'que tenes en oferta') THEN 'promotions'
                WHEN product IS NOT NULL THEN 'search'
                WHEN plain IN ('mas', 'siguiente', 'otras', 'mas opciones') THEN 'more' ELSE 'other' END AS intent
    FROM texts
), threads AS (
    SELECT *, max(event_id) FILTER (intent = 'search') OVER (PARTITION BY tenant, sender ORDER BY event_id) AS thread
    FROM intents
)
SELECT event_id, tenant, sender, customer_id, intent,
       CASE WHEN intent IN ('search', 'more') AND thread IS NOT NULL
            THEN first(product) OVER so_far END AS search_query,
       CASE WHEN intent = 'promotions' THEN 1
            WHEN search_query IS NOT NULL THEN 1 + count(*) FILTER (intent = 'more') OVER so_far END::INTEGER AS page
FROM threads WINDOW so_far AS (PARTITION BY thread ORDER BY event_id)
"""

STREAM_CLASSIFY_REQUESTS_SQL = (
    f"SELECT event_id, intent, search_query, page FROM ({_REQUESTS})"
)

ANSWER_CHAT_SEARCHES_SQL = f"""
WITH searches AS (
    SELECT *, event_id AS call_id, NULL::VARCHAR AS store, search_query AS input_text
    FROM ({_REQUESTS}) WHERE search_query IS NOT NULL
)
SELECT event_id, tenant, sender, customer_id, search_query, s.page, n_found, total, has_more, match_kind,
       message AS reply
FROM searches s
JOIN ({page_summaries_sql("FROM searches")}) USING (call_id)
LEFT JOIN ({product_lists_sql("FROM searches")}) USING (call_id)
"""
