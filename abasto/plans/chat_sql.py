"""DuckDB SQL reference queries for the batch chat jobs."""

from abasto.plans.cart_reports_sql import LIVE_CARTS
from abasto.plans.customers_sql import CUSTOMER_LOOKUP
from abasto.plans.search_sql import search_pages
from abasto.plans.shared_sql import calls, entries, strip_accents

_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(13)"


def _try_parse_json(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def _json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '{path}') = 'VARCHAR' THEN nullif({document} ->> '{path}', '') END"


_ANSWER_PATHS = ("$.content.parts[0].text", "$.response.text", "$.text")
_ANSWER = (
    f"coalesce({', '.join(_json_string('response', path) for path in _ANSWER_PATHS)})"
)

MESSAGES = f"""
SELECT event_id, received_at, c.tenant, c.agent, document ->> '$.messages[0].from' AS sender,
       document ->> '$.messages[0].id' AS message_id, document ->> '$.messages[0].type' AS message_type,
       document ->> '$.messages[0].text.body' AS body
FROM (SELECT *, {_try_parse_json("payload")} AS document FROM chat_events) e
JOIN companies c ON c.phone_number_id = (document ->> '$.metadata.phone_number_id')
WHERE sender IS NOT NULL AND (document ->> '$.statuses') IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY c.tenant) = 1
"""

PARSE_TRANSCRIPTS_SQL = f"""
SELECT event_id, words NOT IN ('', '[AUDIO_INAUDIBLE]', '[SIN_VOZ]') AS ok,
       CASE WHEN ok THEN words ELSE '' END AS transcript
FROM (SELECT event_id, trim(coalesce({_ANSWER}, ''), {_WHITESPACE_CHARS}) AS words
      FROM (SELECT event_id, {_try_parse_json("audio_response")} AS response FROM chat_events WHERE audio_response IS NOT NULL))
"""

PARSE_IMAGE_RESULTS_SQL = f"""
WITH texts AS (
    SELECT event_id,
           replace(regexp_replace(coalesce({_ANSWER}, image_response), '```json', '', 'gi'), '```', '') AS text
    FROM (SELECT *, {_try_parse_json("image_response")} AS response FROM chat_events WHERE image_response IS NOT NULL)
), answers AS (
    SELECT event_id, {_json_string("answer", "$.tipo_producto")} AS kind, {_json_string("answer", "$.marca")} AS brand,
           coalesce(kind, 'Desconocido') AS product_type,
           coalesce({_json_string("answer", "$.descripcion_breve")}, '') AS description,
           CASE WHEN list_distinct(json_type(answer, '$.palabras_clave_busqueda[*]')) = ['VARCHAR']
                THEN answer ->> '$.palabras_clave_busqueda[*]' ELSE [] END AS keywords,
           coalesce({_json_string("answer", "$.confianza")}, 'baja') AS confidence,
           CASE WHEN brand <> 'null' THEN trim(coalesce(kind, '') || ' ' || brand, {_WHITESPACE_CHARS})
                WHEN product_type = 'Desconocido' THEN '' ELSE product_type END AS search_query
    FROM (SELECT event_id, {_try_parse_json("text")} AS answer FROM texts) WHERE json_type(answer) = 'OBJECT'
)
SELECT event_id, product_type IS NOT NULL AS ok, product_type, brand, description, keywords, confidence, search_query
FROM texts LEFT JOIN answers USING (event_id)
"""

_PHOTO_REQUESTS = f"""
SELECT event_id AS call_id, m.tenant, d.customer_id, NULL::VARCHAR AS store, search_query AS input_text, 1 AS page
FROM ({MESSAGES}) m JOIN ({PARSE_IMAGE_RESULTS_SQL}) USING (event_id)
JOIN ({CUSTOMER_LOOKUP}) d ON d.tenant = m.tenant AND d.identifier = m.sender
WHERE search_query <> ''
"""
SEARCH_BY_PHOTO_SQL = f"""
WITH photos AS ({_PHOTO_REQUESTS})
SELECT call_id AS event_id, position, customer_id, input_text AS search_query, total, sku, name, gross_price, is_exact
FROM photos JOIN ({search_pages("FROM photos")}) USING (call_id)
"""

READ_FAQ_FILE_SQL = """
WITH lines AS (
    SELECT tenant, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (SELECT tenant, string_split(replace(faq_csv, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM companies)
), cells AS (
    SELECT tenant, line_no, trim(line[:strpos(line, ',') - 1], ' ') AS question,
           trim(line[strpos(line, ',') + 1:], ' ') AS cell
    FROM lines WHERE line_no > 1 AND contains(line, ',')
)
SELECT tenant, line_no, question, CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS answer
FROM cells WHERE question <> '' AND answer <> ''
"""


def _normalize_text(text: str) -> str:
    return f"nullif(trim(regexp_replace({strip_accents(f'lower({text})')}, '[^a-z0-9]+', ' ', 'g')), '')"


ANSWER_FAQ_SQL = f"""
SELECT call_id, coalesce(own, fallback) AS answer,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN fallback IS NOT NULL THEN 'fallback' ELSE 'none' END AS source
FROM (SELECT call_id,
             (SELECT min(answer) FROM ({entries("companies", "faq", "tenant")}) f
              WHERE f.tenant = r.tenant AND answer <> '' AND {_normalize_text("question")} = wording) AS own,
             (SELECT arg_min(answer, line_no) FROM ({READ_FAQ_FILE_SQL}) f
              WHERE f.tenant = r.tenant AND {_normalize_text("question")} = wording) AS fallback
      FROM (SELECT call_id, tenant, {_normalize_text("input_text")} AS wording FROM ({calls("ask_faq")})) r)
"""

_COMPONENTS = entries("companies", "components", "tenant")
_MATCHED_TEMPLATES = f"""
SELECT r.call_id, t.*
FROM ({calls("get_templates")}) r JOIN ({entries("companies", "templates", "tenant")}) t ON t.tenant = r.tenant
WHERE t.active AND NOT t.is_deleted
  AND (coalesce(trim(r.input_text, ' '), '') = '' OR contains(lower(t.name), lower(trim(r.input_text, ' '))))
"""

GET_TEMPLATES_SQL = f"""
WITH firsts AS (
    SELECT *,
           (SELECT list(e.parameter_name ORDER BY e.parameter_name NULLS FIRST)
            FROM unnest(examples) u(e)) AS variables,
           (SELECT list(b.button_text ORDER BY b.sort_order NULLS FIRST, b.button_text NULLS FIRST)
            FROM unnest(buttons) u(b)) AS button_texts
    FROM ({_COMPONENTS})
    QUALIFY row_number() OVER (
        PARTITION BY tenant, template_id, component_type ORDER BY sort_order NULLS FIRST, component_id) = 1
)
SELECT call_id, template_id, t.name, t.language, nullif(header.text_content, '') AS header_text,
       nullif(header.component_format, '') AS header_format, nullif(body.text_content, '') AS body_text,
       nullif(footer.text_content, '') AS footer_text, coalesce(body.variables, []) AS variables,
       coalesce(actions.button_texts, []) AS buttons
FROM ({_MATCHED_TEMPLATES}) t
LEFT JOIN (FROM firsts WHERE component_type = 'HEADER') header USING (tenant, template_id)
LEFT JOIN (FROM firsts WHERE component_type = 'BODY') body USING (tenant, template_id)
LEFT JOIN (FROM firsts WHERE component_type = 'FOOTER') footer USING (tenant, template_id)
LEFT JOIN (FROM firsts WHERE component_type = 'BUTTONS') actions USING (tenant, template_id)
"""

EXPORT_TEMPLATE_DOCUMENTS_SQL = f"""
SELECT call_id, template_id, count(component_id)::INTEGER AS n_components,
       coalesce(sum(len(buttons)), 0)::INTEGER AS n_buttons, coalesce(sum(len(examples)), 0)::INTEGER AS n_examples
FROM ({_MATCHED_TEMPLATES}) LEFT JOIN ({_COMPONENTS}) USING (tenant, template_id) GROUP BY call_id, template_id
"""

ESCALATE_TO_HUMAN_SQL = f"""
SELECT call_id, tenant, coalesce(last_ticket, 0) + row_number() OVER (PARTITION BY tenant ORDER BY call_id) AS ticket,
       handoff.phone, handoff.message_id, 'TEXT' AS message_type, input_text AS message_text,
       nullif(handoff.customer_name, '') AS customer_name, nullif(handoff.contact_reason, '') AS contact_reason
FROM ({calls("escalate")})
LEFT JOIN (SELECT tenant, max(TRY_CAST(entry_value AS INTEGER)) AS last_ticket
           FROM ({entries("companies", "chat_context", "tenant")})
           WHERE entry_key = 'customer_code' AND regexp_full_match(entry_value, '[0-9]+')
           GROUP BY tenant) USING (tenant)
WHERE tenant IS NOT NULL
"""

ESCALATION_HISTORIES_SQL = f"""
SELECT call_id, count(event_id) AS n_earlier, string_agg(body, chr(10) ORDER BY event_id) FILTER (age <= 30) AS history
FROM (SELECT call_id, event_id, body, row_number() OVER (PARTITION BY call_id ORDER BY event_id DESC) AS age
      FROM ({calls("escalate")}) r
      LEFT JOIN ({MESSAGES}) m ON m.tenant = r.tenant AND m.sender = r.handoff.phone AND m.received_at <= r.called_at)
GROUP BY call_id
"""

_PLACEHOLDER_PATTERN = r"'\{\{([^{}]*)\}\}'"

SEND_CART_REMINDERS_SQL = f"""
WITH bodies AS (
    SELECT tenant, template_id, first(text_content ORDER BY sort_order NULLS FIRST, component_id) AS body
    FROM ({_COMPONENTS}) WHERE component_type = 'BODY' GROUP BY ALL),
chosen AS (
    SELECT tenant, template_id, name AS template_name, language, body
    FROM ({entries("companies", "templates", "tenant")}) JOIN bodies USING (tenant, template_id)
    WHERE active AND NOT is_deleted AND contains(lower(name), 'saldo') AND body <> ''
    QUALIFY row_number() OVER (PARTITION BY tenant ORDER BY name, template_id) = 1),
due AS (
    SELECT *, coalesce(nullif(phone1, ''), nullif(phone2, ''), nullif(phone3, '')) AS phone,
           list_transform(regexp_extract_all(body, {_PLACEHOLDER_PATTERN}, 1), lambda variable: CASE variable
               WHEN 'nombre' THEN coalesce(name, legal_name)
               WHEN 'monto' THEN round(total, 2)::VARCHAR
               WHEN 'fecha' THEN strftime(expires_at, '%Y-%m-%d')
               WHEN 'ruta' THEN list_min(list_transform(routes, lambda route: route.route_id))::VARCHAR END) AS filled,
           CASE WHEN template_id IS NULL THEN 'no_template' WHEN phone IS NULL THEN 'no_phone'
                WHEN list_count(filled) < len(filled) OR list_contains(filled, '') THEN 'missing_value'
                ELSE 'ready' END AS outcome
    FROM customer_master JOIN ({LIVE_CARTS}) USING (tenant, customer_id) LEFT JOIN chosen USING (tenant)),
ready AS (
    SELECT cart_id, filled AS vars,
           array_to_string(flatten(list_transform(
               regexp_split_to_array(body, {_PLACEHOLDER_PATTERN}), lambda part, n: [part, filled[n]])), '') AS message,
           '[SEND_TEMPLATE:' || json_object('name', template_name, 'lang', language, 'vars', filled) || ']' AS marker
    FROM due WHERE outcome = 'ready')
SELECT tenant, customer_id, cart_id, phone, template_id, outcome, vars, message, marker
FROM due LEFT JOIN ready USING (cart_id)
"""
