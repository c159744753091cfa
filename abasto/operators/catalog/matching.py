"""Match search queries to products using the search index.

A product can only contain a token if it has all of the token's trigrams, so each token is looked up by its rarest
trigram, or skipped if any trigram is missing from the vocabulary. A query with no token of at least three characters
uses the empty key, which every product has. To handle misspellings, queries are also looked up by their phonetic keys.

Only postings that some search looks up are joined to store stock, and they are then joined to the searches within each
store's tiles. A search's cost therefore depends on how many products its store has for that key, not on the size of
the tenant's catalog.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    inline_outer,
    isnull,
    size,
    when,
)

from abasto.functions.text import tokenize_query, sound_code, phonetic_similarity
from abasto.operators.catalog.index import (
    ENTRY,
    SearchIndex,
    extract_ngrams,
    phonetic_index_keys,
)
from abasto.operators.catalog.shelves import OFFERED
from abasto.operators.catalog.tiles import SEARCH_IN_TILE, Tiling
from abasto.operators.joins import skew_join
from abasto.operators.ordering import sort_aggregate
from abasto.sources.schemas import PRODUCT_KEY
from abasto.sources.scratch import materialize

_TERM_KEYS = ["term", "tenant"]
# No duplicate matches: a product has each index key once, and identical phonetic codes match only on their first key.
_MATCH_CONDITION = "IF(term IS NULL, startswith(entry, '?') OR sound != query_sound, contains(search_text, term))"


def find_candidates(
    tiling: Tiling, index: SearchIndex, by_token: bool = True, by_sound: bool = True
) -> DataFrame:
    """Return one row per search and available product that contains a query token or matches phonetically.

    ``tiling.searches`` must have a context and a lowercase ``query``. ``hits`` counts the matched tokens, including
    repeats; a query with no tokens is matched as a whole string. ``score`` is the phonetic similarity, from 0 to 4.
    """
    index_keys = when(isnull("term"), phonetic_index_keys("entry")).otherwise(
        array("entry")
    )
    lookups = (
        build_index_lookups(tiling.searches, index, by_token, by_sound)
        .withColumn("entries", index_keys)
        .drop("entry")
    )
    lookup_keys = materialize(
        lookups.select(explode("entries").alias("entry"), "tenant").distinct(),
        "asked-entries",
    )
    postings = skew_join(
        index.under("postings", lookup_keys), lookup_keys, ENTRY, "left_semi"
    )
    matched_products = postings.groupBy(*PRODUCT_KEY).agg(
        collect_list("entry").alias("entries")
    )
    matched_products = matched_products.join(
        index.products.select(
            *PRODUCT_KEY, "name", "lists", "profiles", "sound", "search_text"
        ),
        PRODUCT_KEY,
    )

    # Stock has one row per product and store, so there are no hot keys and the products can keep their partitioning.
    store_products = index.stock.join(matched_products, PRODUCT_KEY)
    score = phonetic_similarity(col("sound"), col("query_sound")).alias("score")
    return (
        tiling.pairs(store_products, lookups)
        .filter(f"{_MATCH_CONDITION} AND {OFFERED}")
        .groupBy(*SEARCH_IN_TILE, *PRODUCT_KEY, "name", "stock", "n_tokens", score)
        .agg(count("term").cast("int").alias("hits"))
        .withColumn("is_exact", expr("hits > 0 AND hits = n_tokens"))
    )


def build_index_lookups(
    searches: DataFrame,
    index: SearchIndex,
    by_token: bool = True,
    by_sound: bool = True,
) -> DataFrame:
    """Return one row per search ``term`` with its index key in ``entry``, plus a phonetic lookup row with a null term.

    The phonetic row's ``entry`` is the full phonetic code, which represents all of its :func:`phonetic_index_keys`.
    """
    token_probes = expr(
        """IF(size(tokens) = 0, array(struct('' AS entry, query AS term)),
                         transform(tokens, term -> struct(string(NULL) AS entry, term)))"""
    )
    phonetic_probes = expr("array(struct(query_sound AS entry, string(NULL) AS term))")
    probes = concat(
        *(
            probe
            for probe, is_enabled in (
                (token_probes, by_token),
                (phonetic_probes, by_sound),
            )
            if is_enabled
        )
    )
    parsed = searches.withColumns(
        {"tokens": tokenize_query("query"), "query_sound": sound_code("query")}
    )
    n_tokens = size("tokens").alias("n_tokens")
    lookups = parsed.select(
        *searches.columns, "query_sound", n_tokens, inline_outer(probes)
    ).drop("query")
    if by_token:
        terms = parsed.select(
            "tenant", explode_outer("tokens").alias("term")
        ).distinct()
        lookups = skew_join(
            lookups,
            materialize(_find_rarest_ngrams(terms, index), "rarest-grams"),
            _TERM_KEYS,
            "left",
        )
        lookups = lookups.withColumn("entry", coalesce("entry", "rarest")).drop(
            "rarest"
        )
    return lookups.filter("entry IS NOT NULL")


def _find_rarest_ngrams(terms: DataFrame, index: SearchIndex) -> DataFrame:
    """Return the ``rarest`` n-gram of each term whose n-grams are all in the tenant's vocabulary.

    A missing n-gram has a null count, which sorts first and so causes the term to be filtered out.
    """
    term_ngrams = terms.select(
        *_TERM_KEYS, explode_outer(extract_ngrams("term")).alias("entry")
    )
    ngram_counts = skew_join(
        term_ngrams,
        index.under("vocabulary", term_ngrams).hint("shuffle_hash"),
        ENTRY,
        "left",
    )
    rarest_ngrams = sort_aggregate(
        ngram_counts, _TERM_KEYS, expr("min(struct(n_products, entry)) AS least")
    )
    return rarest_ngrams.filter("least.n_products > 0").selectExpr(
        *_TERM_KEYS, "least.entry AS rarest"
    )
