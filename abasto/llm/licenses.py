"""License detection by n-gram matching and diagonal voting, using only DataFrame operations.

Every ``k``-word n-gram in a document is hashed and joined to the template n-grams with the same hash. Each hit votes
for its *diagonal*: the document position minus the template position. A verbatim copy puts all its votes on one
diagonal, while an inserted or deleted word shifts later hits to an adjacent one, so nearby diagonals are merged into
bands. Bands with enough votes are then verified: the actual words must be equal and appear in template order.

Each document is tokenized once, and only its hits are materialized and shuffled.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    lag,
    least,
    lit,
    nvl,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from abasto.llm.corpus import deduplicate_by_doc_id, sanitized_text
from abasto.llm.license_templates import TEMPLATES, Template
from abasto.llm.tasks import settle

# A word is a run of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Templates are broadcast. This many words take tens of megabytes, enough for every well-known license in full.
MAX_TEMPLATE_WORDS = 200_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, **match_options: float
) -> DataFrame:
    """Return one row per document, summarizing the matches of :func:`find_licenses` for the same arguments.

    ``n_names``, ``first_name_word``, ``last_name_word`` and ``name_labels`` describe license name matches only.
    ``labels`` covers all templates, and ``score`` is the highest match score, or 0 if nothing matches. A null or empty
    text has no words.
    """
    hits = _hits(
        deduplicate_by_doc_id(docs),
        _extract_template_ngrams(templates, **match_options),
    )
    match_summary = (
        _hits_to_spans(hits)
        .groupBy("doc_id")
        .agg(
            count_if("is_name").alias("n_names"),
            expr("min(start) FILTER (WHERE is_name) AS first_name_word"),
            expr("max(start) FILTER (WHERE is_name) AS last_name_word"),
            expr("collect_set(label) FILTER (WHERE is_name) AS name_labels"),
            collect_set("label").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = hits.select("doc_id", "n_words").distinct()
    return word_counts.join(match_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "nvl(n_names, 0) AS n_names",
        "first_name_word",
        "last_name_word",
        "sort_array(nvl(name_labels, array())) AS name_labels",
        "sort_array(nvl(labels, array())) AS labels",
        "nvl(score, 0) AS score",
    )


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, **match_options: float
) -> DataFrame:
    """Return one row per template match: ``doc_id``, ``label``, ``is_name``, the word span ``[start, end)``,
    ``coverage``, and ``score`` (coverage times the template weight).

    Matching ignores ASCII case and punctuation. ``gram_words`` (default 3) is the n-gram size ``k``; a shorter template
    is a single n-gram. A non-verbatim template may shift by up to ``max_drift`` (default 4) words per edit, and matches
    if its matching n-grams cover at least ``min_coverage`` (default 0.7) of it.

    Where matches overlap, the best fit is kept, so a license is not mistaken for a near-identical one or for those it
    cites. Name matches are always kept. See :mod:`abasto.llm` for how malformed rows are handled.
    """
    return _hits_to_spans(
        _hits(
            deduplicate_by_doc_id(docs),
            _extract_template_ngrams(templates, **match_options),
        )
    )


def _hits_to_spans(hits: DataFrame) -> DataFrame:
    hits = (
        hits.filter("place IS NOT NULL")
        .repartition("doc_id")
        .withColumn("diagonal", expr("position - place"))
    )
    match_keys = ["doc_id", "template"]

    votes = hits.groupBy(*match_keys, "diagonal").agg(
        count("*").alias("votes"),
        collect_list(struct("position", "place", "words", "expected")).alias("hits"),
    )
    diagonal_window = Window.partitionBy(*match_keys).orderBy("diagonal")
    is_within_drift = col("diagonal") - lag("diagonal").over(diagonal_window) <= col(
        "template.max_drift"
    )
    bands = (
        _assign_run_ids(votes, is_within_drift, diagonal_window, "band")
        .groupBy(*match_keys, "band")
        .agg(F.sum("votes").alias("votes"), flatten(collect_list("hits")).alias("hits"))
        .filter(
            "votes * template.gram_words / template.n_words >= template.min_coverage"
        )
    )

    verified_hits = bands.select(*match_keys, "band", inline("hits")).filter(
        "words = expected"
    )
    position_window = Window.partitionBy(*match_keys, "band").orderBy(
        "position", "place"
    )
    advance = least(
        *(col(name) - lag(name).over(position_window) for name in ("position", "place"))
    )
    newly_covered = expr(
        "IF(advance > 0, least(advance, template.gram_words), template.gram_words)"
    )
    spans = (
        _assign_run_ids(
            verified_hits.withColumn("advance", advance),
            col("advance") > 0,
            position_window,
            "span",
        )
        .groupBy(*match_keys, "band", "span")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.sum(newly_covered).alias("covered"),
        )
        .filter("covered / template.n_words >= template.min_coverage")
        .selectExpr(
            "doc_id",
            "template.label",
            "template.is_name",
            "CAST(first AS long) AS start",
            "CAST(last + template.gram_words AS long) AS end",
            "covered / template.n_words AS coverage",
            "covered / template.n_words * template.weight AS score",
            "2 * covered - template.n_words AS fit",
        )
    )
    return _suppress_overlapping_spans(spans).drop("fit")


def _suppress_overlapping_spans(spans: DataFrame) -> DataFrame:
    """In each chain of overlapping spans, drop non-name spans that lie mostly inside the best one and fit worse."""
    span_window = Window.partitionBy("doc_id").orderBy("start", "end", "label")
    overlaps_previous = col("start") < F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    best_span = F.max(struct("fit", "start", "end")).over(
        Window.partitionBy("doc_id", "chain")
    )
    chained_spans = _assign_run_ids(
        spans, overlaps_previous, span_window, "chain"
    ).withColumn("best", best_span)
    has_low_overlap = (
        "2 * (least(end, best.end) - greatest(start, best.start)) <= end - start"
    )
    return chained_spans.filter(
        f"is_name OR fit = best.fit OR {has_low_overlap}"
    ).select(spans.columns)


def _assign_run_ids(
    df: DataFrame, continues_run: Column, window: Window, output_col: str
) -> DataFrame:
    """Assign an ID to each run of consecutive rows. A new run starts wherever ``continues_run`` is false or null."""
    flagged = df.withColumn(output_col, when(continues_run, 0).otherwise(1))
    return flagged.withColumn(
        output_col,
        F.sum(output_col).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def _hits(docs: DataFrame, ngrams_by_size: dict[int, list[dict]]) -> DataFrame:
    """Join document n-grams (``doc_id``, ``position``, ``words``) to the template n-grams with the same hash.

    Every row also carries the document's ``n_words``. The first word of a document yields a row even without a hit.
    """
    words = regexp_extract_all(
        translate(sanitized_text(), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )
    # Everything up to the filter is one codegen loop, so a document's rows share its word array without copying it.
    positions = docs.select("doc_id", words.alias("text")).selectExpr(
        "*", "posexplode_outer(text) AS (position, word)"
    )
    for size, ngrams in ngrams_by_size.items():
        ngram_hash = xxhash64(
            *(get("text", col("position") + offset) for offset in range(size))
        )
        index = _build_ngram_index(docs.sparkSession, size, ngrams)
        positions = positions.withColumn("hash", ngram_hash).join(
            broadcast(index), "hash", "left"
        )
    ngram_cols = [f"grams_{size}" for size in ngrams_by_size]
    ngram_words = F.slice("text", col("position") + 1, max(ngrams_by_size)).alias(
        "words"
    )
    hits = (
        positions.filter(
            coalesce(*ngram_cols).isNotNull() | expr("nvl(position, 0) = 0")
        )
        .select(
            "doc_id",
            expr("bigint(size(text)) AS n_words"),
            "position",
            ngram_words,
            *ngram_cols,
        )
        .select("*", inline_outer(concat(*(nvl(name, array()) for name in ngram_cols))))
        .withColumn("words", F.slice("words", 1, array_size("expected")))
    )
    return settle(hits.drop(*ngram_cols), "license-hits")


def _build_ngram_index(spark: SparkSession, size: int, ngrams: list[dict]) -> DataFrame:
    join_key = xxhash64(*(col("expected")[offset] for offset in range(size)))
    df = spark.createDataFrame(pa.Table.from_pylist(ngrams)).coalesce(1)
    return df.groupBy(join_key.alias("hash")).agg(
        collect_list(struct(*df.columns)).alias(f"grams_{size}")
    )


def _extract_template_ngrams(
    templates: Sequence[Template],
    gram_words: int = 3,
    max_drift: int = 4,
    min_coverage: float = 0.7,
) -> dict[int, list[dict]]:
    """Return template n-grams by size, each with its ``expected`` words, position (``place``) and ``template``.

    An n-gram that repeats within a template would vote for the wrong diagonals and merge their bands. Non-verbatim
    templates therefore use only their unique n-grams, and coverage is measured over the words in those n-grams.
    """
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    tokenized = {
        template: re.findall(WORD_PATTERN, template.text.translate(lowercase_table))
        for template in templates
    }
    if (
        not tokenized
        or not all(tokenized.values())
        or sum(map(len, tokenized.values())) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"there must be templates, each with a word, and at most {MAX_TEMPLATE_WORDS} words in all"
        )
    ngrams_by_size = defaultdict(list)
    for template_id, (template, words) in enumerate(tokenized.items()):
        size = min(gram_words, len(words))
        is_verbatim = template.is_name or template.is_verbatim
        ngrams = [
            tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)
        ]
        counts = Counter(ngrams)
        positions = [
            pos for pos, ngram in enumerate(ngrams) if is_verbatim or counts[ngram] == 1
        ] or range(len(ngrams))
        metadata = {
            "number": template_id,
            "label": template.label,
            "is_name": template.is_name,
            "weight": float(template.weight),
            "n_words": len(
                {pos + offset for pos in positions for offset in range(size)}
            ),
            "gram_words": size,
            "max_drift": 0 if is_verbatim else max_drift,
            "min_coverage": 1.0 if is_verbatim else float(min_coverage),
        }
        for pos in positions:
            ngrams_by_size[size].append(
                {
                    "expected": words[pos : pos + size],
                    "place": pos,
                    "template": metadata,
                }
            )
    return ngrams_by_size
