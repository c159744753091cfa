"""Classify message intents by matching fixed phrases, and resolve "more" pagination requests."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    regexp_extract,
    struct,
    when,
)

from abasto.functions.text import (
    ACCENTED,
    UNACCENTED,
    strip_accents,
    non_empty,
    clean_text,
)
from abasto.operators.chat.model_output import with_transcript
from abasto.operators.customers.identity import resolve_customer_id
from abasto.operators.ordering import balanced_block_id, with_preceding_aggregates
from abasto.sources.schemas import SESSION_KEY


@dataclass(frozen=True)
class IntentPhrases:
    """Trigger phrases for each intent, in lower case without accents. ``X`` is a placeholder for the product."""

    categories: tuple[str, ...] = ("que tienes", "que hay", "dejame ver")
    promotions: tuple[str, ...] = (
        "promociones",
        "ofertas",
        "descuentos",
        "rebajas",
        "que tenes en promo",
        "que tenes en oferta",
    )
    search: tuple[str, ...] = ("busco X", "necesito X", "a ver tus X", "que X tienes")
    more: tuple[str, ...] = ("mas", "siguiente", "otras", "mas opciones")

    def lists(self, words: Column) -> Column:
        """Return whether the cleaned text matches any of the phrases, ignoring accents."""
        patterns = (
            ".+".join(map(re.escape, phrase.split("X")))
            for phrases in astuple(self)
            for phrase in phrases
        )
        return strip_accents(words).rlike(rf"\A(?:{'|'.join(patterns)})\z")


DEFAULT_PHRASES = IntentPhrases()


def with_text(messages: DataFrame) -> DataFrame:
    """Add ``text``: the message body, falling back to the voice note transcript."""
    return with_transcript(messages).withColumn("text", coalesce("body", "transcript"))


def classify_messages(
    messages: DataFrame, customers: DataFrame, phrases: IntentPhrases = DEFAULT_PHRASES
) -> DataFrame:
    """Add ``customer_id``, ``words``, ``intent``, ``search_query`` and ``page``, classifying each ``text`` independently."""
    return identify_senders(match_intent_phrases(messages, phrases), customers)


def identify_senders(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Add each sender's ``customer_id``. Unknown senders always get the ``unidentified`` intent, with no query or page."""
    unidentified_values = {
        "intent": "'unidentified'",
        "search_query": "NULL",
        "page": "NULL",
    }
    return resolve_customer_id(requests, "sender", customers).withColumns(
        {
            name: expr(f"nvl2(customer_id, {name}, {value})")
            for name, value in unidentified_values.items()
        }
    )


def match_intent_phrases(
    messages: DataFrame, phrases: IntentPhrases = DEFAULT_PHRASES, text: str = "text"
) -> DataFrame:
    """Add the cleaned ``text`` as ``words``, and the ``intent``, ``search_query`` and ``page`` parsed from it."""
    unaccented_words = strip_accents("words")
    intent = (
        when(unaccented_words.isin(*phrases.categories), "categories")
        .when(unaccented_words.isin(*phrases.promotions), "promotions")
        .when(unaccented_words.isin(*phrases.more), "more")
        .when(isnotnull("_product"), "search")
        .otherwise("other")
    )
    return (
        messages.withColumn("words", clean_text(text))
        .withColumn("_product", _product(col("words"), phrases))
        .withColumn("intent", intent)
        .selectExpr(
            "*",
            "IF(intent = 'search', _product, NULL) AS search_query",
            "IF(intent IN ('search', 'promotions'), 1, NULL) AS page",
        )
        .drop("_product")
    )


def resolve_next_page_requests(
    requests: DataFrame, session_keys: Sequence[str] = tuple(SESSION_KEY)
) -> DataFrame:
    """Return the "more" requests with a ``continues`` struct: the ``search_query`` and next ``page`` of the session's
    most recent preceding search, or null if there is none.
    """
    is_more = col("intent") == "more"
    turns = requests.filter("intent IN ('search', 'more')")
    window_args = (
        session_keys,
        balanced_block_id(turns, session_keys, "event_id"),
        ["event_id"],
    )
    turns_with_counts = with_preceding_aggregates(
        turns, *window_args, sums={"n_more": is_more.cast("int")}
    )
    search_struct = when(~is_more, struct("event_id", "search_query", "page", "n_more"))
    next_page = expr("""
        IF(opening IS NULL, NULL, struct(opening.search_query, int(opening.page + n_more - opening.n_more + 1) AS page))
    """)
    turns_with_last_search = with_preceding_aggregates(
        turns_with_counts, *window_args, maxima={"opening": search_struct}
    )
    return turns_with_last_search.filter(is_more).select(
        *requests.columns, next_page.alias("continues")
    )


def _product(words: Column, phrases: IntentPhrases) -> Column:
    patterns = (
        r"\A" + "(.+)".join(map(_accent_insensitive_pattern, phrase.split("X"))) + r"\z"
        for phrase in phrases.search
    )
    return coalesce(
        *(non_empty(regexp_extract(words, pattern, 1)) for pattern in patterns)
    )


def _accent_insensitive_pattern(phrase: str) -> str:
    """Build a regex that matches the phrase with or without accents, so the extracted product name keeps its accents."""

    def letter_pattern(letter: str) -> str:
        accented = "".join(
            a for a, plain in zip(ACCENTED, UNACCENTED, strict=True) if plain == letter
        )
        return f"[{letter}{accented}]" if accented else re.escape(letter)

    return "".join(map(letter_pattern, phrase))
