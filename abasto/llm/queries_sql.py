"""DuckDB equivalents of the :mod:`abasto.llm.queries` results expressible in SQL, over a view named ``documents``."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
"""

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_WORDS_REMOVED_SQL = f"""
WITH {_WORDS_CTE},
windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead = 35 AS is_whole, string_agg(word, ' ') OVER ahead AS content
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
judged AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY content) > 1 AS is_repeated FROM windows),
covered AS (
    SELECT doc_id, place, word,
           bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# The columns of ``quality_verdicts`` that do not depend on the fitted model.
QUALITY_STATISTICS_SQL = rf"""
WITH {_WORDS_CTE},
triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS content
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM triples WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated) GROUP BY doc_id),
lines AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM words)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lines LEFT JOIN repeats USING (doc_id)
"""

# The columns of ``license_findings`` that describe license name matches.
LICENSE_NAMES_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM words),
names AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
    END AS label
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN names USING (doc_id)
GROUP BY doc_id
"""
