"""Intent classification and product term extraction for free-text messages.

Each token is looked up in the tenant's catalog vocabulary. Matching tokens form the search query and are masked with a
single placeholder before training or prediction, so the model generalises across products.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    split,
    unhex,
)

from abasto.functions.text import strip_accents, clean_text
from abasto.learning.wordings import (
    SEED_EXAMPLE_WEIGHT,
    SPANISH_VOCABULARY,
    predict_labels,
    aggregate_term_weights,
)
from abasto.operators.catalog.shelves import listable_products
from abasto.operators.changes import with_match_flag
from abasto.operators.chat.faq import faq_entries
from abasto.operators.chat.intents import DEFAULT_PHRASES
from abasto.operators.joins import repartition_before_explode, skew_join
from abasto.sources.scratch import materialize
from abasto.sources.store import Version
from abasto.sources.tables import Tables

# Masks product mentions, as in the fixed phrases. It is upper case, so it cannot occur in a lower-cased message.
_PRODUCT_PLACEHOLDER = "X"

# Training examples that bootstrap the model before any chat has been labelled.
SEED_EXAMPLES = {
    "categories": (*DEFAULT_PHRASES.categories, "catalogo", "categorias"),
    "promotions": DEFAULT_PHRASES.promotions,
    "search": (*DEFAULT_PHRASES.search, _PRODUCT_PLACEHOLDER),
    "more": DEFAULT_PHRASES.more,
    "stock": ("stock", "existencia"),
    "price": ("precio", "cuesta"),
    "cart": ("mi carrito",),
    "escalate": ("hablar con un vendedor",),
}

# Below this vote share, the intent falls back to "search" if the message mentions a product, and to "other" if not.
MIN_SHARE = 0.25
# A word that co-occurs with products in this many utterances is treated as a request word, not a misspelt product.
MIN_REQUEST_WORD_SUPPORT = 3

_UTTERANCE_KEYS = ["words", "tenant"]
# The comparison is accent-sensitive, so "té" can be a product word although "te" cannot.
_NON_PRODUCT_WORDS = sorted(
    {
        "",
        *SPANISH_VOCABULARY.stop_words,
        *" ".join(map(" ".join, SEED_EXAMPLES.values())).split(),
    }
)
_MODEL_TABLES = ("intent_terms", "asking_words")


@dataclass(frozen=True)
class IntentModel:
    """Trained term weights (``tallies``) and request words (``asking_words``), plus the current ``catalog`` vocabulary."""

    tallies: DataFrame
    asking_words: DataFrame
    catalog: DataFrame

    @classmethod
    def learned(cls, labelled_messages: DataFrame, tables: Tables) -> "IntentModel":
        """Train on messages with normalised ``words`` and an ``intent_label``, FAQ questions and the seed examples."""
        vocabulary = _build_catalog_vocabulary(tables)
        questions = faq_entries(tables["companies"]).select(
            clean_text("question"), "tenant", lit("faq")
        )
        label_counts = (
            labelled_messages.select(*_UTTERANCE_KEYS, "intent_label")
            .union(questions)
            .groupBy(*_UTTERANCE_KEYS, "intent_label")
            .count()
        )
        label_counts = materialize(label_counts.dropna(), "labelled-wordings")
        parsed = materialize(
            _parse_utterances(
                label_counts.select(*_UTTERANCE_KEYS).distinct(), vocabulary
            ),
            "parsed-wordings",
        )

        examples = skew_join(label_counts, parsed, _UTTERANCE_KEYS).selectExpr(
            "intent_label AS label", "terms", "count AS weight"
        )
        examples = examples.unionByName(_build_seed_examples(tables.spark)).selectExpr(
            "*", "string(NULL) AS tenant"
        )
        cooccurrence_counts = (
            parsed.filter("names_goods")
            .select(explode("others").alias("word"))
            .groupBy("word")
            .count()
        )
        request_words = cooccurrence_counts.filter(
            col("count") >= MIN_REQUEST_WORD_SUPPORT
        ).select("word")
        return cls(
            materialize(aggregate_term_weights(examples), "intent-terms"),
            request_words,
            vocabulary,
        )

    @classmethod
    def loaded(cls, version: Version, tables: Tables) -> "IntentModel":
        return cls(*map(version.read, _MODEL_TABLES), _build_catalog_vocabulary(tables))

    def saved(self) -> dict[str, DataFrame]:
        """Return the model tables to publish, which :meth:`loaded` reads back."""
        return dict(zip(_MODEL_TABLES, (self.tallies, self.asking_words)))

    def understood(self, messages: DataFrame) -> DataFrame:
        """Add the predicted intent (``meant``) and search query (``sought``) to messages with normalised ``words``.

        If a message mentions products (``names_goods``), the query is those words in their catalog spelling. Otherwise
        it is the message's words, excluding stop words and request words.
        """
        utterances = materialize(
            messages.select(*_UTTERANCE_KEYS).dropna().distinct(), "wordings"
        )
        parsed = materialize(
            _parse_utterances(utterances, self.catalog, self.asking_words),
            "parsed-wordings",
        )
        # Partition by utterance so that the term votes are aggregated without another shuffle.
        repartitioned = repartition_before_explode(parsed, _UTTERANCE_KEYS)
        labels = predict_labels(repartitioned, _UTTERANCE_KEYS, self.tallies).filter(
            col("share") >= MIN_SHARE
        )
        predictions = parsed.join(labels, _UTTERANCE_KEYS, "left").selectExpr(
            *_UTTERANCE_KEYS,
            "coalesce(label, IF(names_goods, 'search', 'other')) AS meant",
            "names_goods",
            "sought",
        )
        return skew_join(messages, predictions, _UTTERANCE_KEYS, "left")


def _build_catalog_vocabulary(tables: Tables) -> DataFrame:
    """Return the shortest ``spelling`` of each word stem (``form``) in each tenant's products."""
    spellings = (
        listable_products(tables)
        .select("tenant", explode(split(clean_text("search_text"), " ")).alias("word"))
        .filter(
            ~col("word").isin(_NON_PRODUCT_WORDS) & ~col("word").rlike(r"\A[0-9]+\z")
        )
        .groupBy(_stem("word").alias("form"), "tenant")
        .agg(expr("min(struct(length(word), word)).word AS spelling"))
    )
    return materialize(spellings, "catalog-words")


def _parse_utterances(
    utterances: DataFrame, vocabulary: DataFrame, request_words: DataFrame | None = None
) -> DataFrame:
    """Add ``terms``, a product flag (``names_goods``), unmatched words (``others``) and the query (``sought``)."""
    digest = unhex(sha2("words", 224))
    tokens = utterances.select(
        *_UTTERANCE_KEYS, posexplode(split("words", " ")).alias("place", "word")
    )
    tokens = tokens.filter(~col("word").isin(_NON_PRODUCT_WORDS)).select(
        digest.alias("digest"), "tenant", "place", "word", _stem("word").alias("form")
    )
    tokens = skew_join(tokens, vocabulary, ["form", "tenant"], "left")
    is_content_word = ~strip_accents("word").isin(_NON_PRODUCT_WORDS)
    if request_words is not None:
        tokens = with_match_flag(tokens, request_words, ["word"], "asks")
        is_content_word = is_content_word & ~col("asks")
    grouped_tokens = (
        tokens.filter(isnotnull("spelling") | is_content_word)
        .groupBy("digest", "tenant")
        .agg(
            expr(
                "sort_array(collect_list(nvl2(spelling, struct(place, spelling), NULL))) AS goods"
            ),
            expr(
                "sort_array(collect_list(nvl2(spelling, NULL, struct(place, word)))).word AS others"
            ),
        )
    )

    masked = expr(
        f"transform(split(words, ' '), (word, n) -> IF(array_contains(goods.place, n), '{_PRODUCT_PLACEHOLDER}', word))"
    )
    masked = regexp_replace(
        strip_accents(array_join(masked, " ")),
        f"{_PRODUCT_PLACEHOLDER}[{_PRODUCT_PLACEHOLDER} ]*{_PRODUCT_PLACEHOLDER}",
        _PRODUCT_PLACEHOLDER,
    )
    return (
        utterances.withColumn("digest", digest)
        .join(grouped_tokens, ["digest", "tenant"], "left")
        .withColumns(
            {"masked": masked, "names_goods": expr("coalesce(size(goods) > 0, false)")}
        )
        .select(
            *_UTTERANCE_KEYS,
            SPANISH_VOCABULARY.terms("masked").alias("terms"),
            "names_goods",
            "others",
            expr(
                "concat_ws(' ', array_distinct(IF(names_goods, goods.spelling, others))) AS sought"
            ),
        )
    )


def _stem(column: str) -> Column:
    """Strip accents and plural endings, so that "pan" matches "panes" and "café" matches "cafes"."""
    return regexp_replace(strip_accents(column), r"(?<=..)(?:es|e|s)\z", "")


def _build_seed_examples(spark: SparkSession) -> DataFrame:
    pairs = [[label, text] for label, texts in SEED_EXAMPLES.items() for text in texts]
    pairs_df = spark.range(1, numPartitions=1).select(explode(lit(pairs)).alias("pair"))
    label = col("pair")[0]
    terms = SPANISH_VOCABULARY.terms(col("pair")[1])
    return pairs_df.select(
        label.alias("label"),
        terms.alias("terms"),
        lit(SEED_EXAMPLE_WEIGHT).alias("weight"),
    )
