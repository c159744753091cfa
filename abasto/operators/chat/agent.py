"""Catalog agent: classify the intent of each chat turn and build its reply.

Fixed phrases always take precedence; other wording is classified by a trained model. Session state has two parts: the
latest search, which "more" paginates, and the last list displayed, which questions refer to.
Multiple logs are processed in one pass, but sessions never span logs.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    trim,
    try_element_at,
    when,
)

from abasto.functions.money import price_text
from abasto.functions.text import collect_sorted, non_empty, clean_text
from abasto.operators.catalog.contexts import with_route_store
from abasto.operators.catalog.index import SearchIndex
from abasto.operators.catalog.search import get_promotion_pages
from abasto.operators.catalog.shelves import build_category_menus
from abasto.operators.chat import mentions
from abasto.operators.chat.intake import route_messages
from abasto.operators.chat.intents import (
    DEFAULT_PHRASES,
    resolve_next_page_requests,
    match_intent_phrases,
    with_text,
)
from abasto.operators.chat.rendering import product_cards, render_product_list
from abasto.operators.chat.replies import search_pages
from abasto.operators.chat.understanding import IntentModel
from abasto.operators.customers.identity import resolve_customer_id
from abasto.operators.promotions.eligibility import PromotionBook
from abasto.operators.promotions.labels import COMPACT, DETAILED, LABEL_KEY, Labeller
from abasto.settings import CURRENCY_SIGN, DEFAULT_LIST
from abasto.sources.schemas import CUSTOMER_KEY, SESSION_KEY
from abasto.sources.scratch import materialize, run_concurrently
from abasto.sources.tables import Tables

TURN_KEYS = ["event_id", "log"]
CHAT_KEYS = [*SESSION_KEY, "log"]

# Reply templates: list headers and footers, plus a fallback per action for when there is no list to show.
PAGE_HEADER = "🛒 Opciones %s a %s de %s:"
PAGE_FOOTER = "Responde con el número del producto que quieres."
PAGE_FOOTER_WITH_MORE = (
    "Responde con el número del producto, o escribe *más* para seguir viendo."
)
MENU_HEADER = "Estas son las categorías que tengo para ti (precios sin impuesto):"
MENU_ITEM = f"%s. *%s* (%s) — de {CURRENCY_SIGN}%s a {CURRENCY_SIGN}%s"
BASE_PRICE_NOTICE = "Ese es el precio sin promoción; si hay alguna, se aplica al agregar el producto al carrito."
FALLBACK_REPLIES = {
    "unidentified": "Para atenderte necesito tu código de cliente. ¿Me lo compartes?",
    "search": "No encontré ese producto en tu catálogo. Escribe *qué hay* para ver las categorías.",
    "promotions": "Por ahora no hay promociones en tu catálogo.",
    "categories": "Por ahora no hay productos disponibles en tu catálogo.",
    "list_ended": "Ya no quedan más opciones en esa lista. ¿Buscas otro producto?",
    "more": "¿De qué producto quieres ver opciones?",
    "cart": "Para pedir, escribe *dame*, la cantidad y el producto, o *del* y su número en la lista.",
    "stock": mentions.NO_PRODUCT_REPLY,
    "price": mentions.NO_PRODUCT_REPLY,
    "faq": "Paso tu consulta a nuestras preguntas frecuentes; enseguida te respondo.",
    "escalate": "Paso tu conversación a una persona de nuestro equipo.",
    "other": "Te ayudo con el catálogo: escribe *busco* y un producto, *qué hay* o *promociones*.",
}

# Matches requests for the price with and without a promotion: "con y sin promoción", "sin promo vs con promo".
_PROMO_WORD_PATTERN = "(?:promo|oferta|descuento)[^ ]*"
_PRICE_COMPARISON_PATTERN = f"(?:^| )(?:con(?: {_PROMO_WORD_PATTERN})? (?:y|o|vs) sin|sin(?: {_PROMO_WORD_PATTERN})? (?:y|o|vs) con) {_PROMO_WORD_PATTERN}"


def classify_turns(
    logs: Mapping[str, DataFrame], tables: Tables, model: IntentModel
) -> DataFrame:
    """Return every text or voice message in the named ``logs``, with the ``intent`` of its first request.

    Searches get a ``search_query``, and stock or price questions get the product ``mention``. Messages are classified
    whether or not the sender has a ``customer_id``.
    """
    events = reduce(
        DataFrame.unionByName,
        (log_df.withColumn("log", lit(name)) for name, log_df in logs.items()),
    )
    messages = with_text(route_messages(events, tables["companies"])).filter(
        "text IS NOT NULL"
    )
    messages = resolve_customer_id(messages, "sender", tables["customer_master"])
    message_cols = [
        *TURN_KEYS,
        *SESSION_KEY,
        "customer_id",
        "received_at",
        "message_id",
        "text",
    ]
    classified = match_intent_phrases(
        _with_first_request(materialize(messages.select(message_cols), "messages")),
        text="request",
    )
    classified = model.understood(
        classified.withColumn("question", mentions.question(col("words")))
    )

    has_phrase_match = col("intent") != "other"
    intent = (
        when(has_phrase_match, col("intent"))
        .when(col("question.asked").isin(*mentions.STOCK_QUESTIONS), "stock")
        .when(isnotnull("question") | col("wants_both_prices"), "price")
        .otherwise(col("meant"))
    )
    mention = coalesce(
        "question",
        mentions.extract_free_text_mention(
            col("words"), expr("IF(names_goods, sought, NULL)")
        ),
    )
    turns = classified.select(
        *message_cols,
        intent.alias("intent"),
        when(
            intent == "search", coalesce("search_query", non_empty("sought"), "words")
        ).alias("search_query"),
        when(intent.isin("stock", "price"), mention).alias("mention"),
        (
            col("asks_twice")
            | isnotnull("question") & col("words").contains(mentions.AND)
        ).alias("asks_twice"),
        "wants_both_prices",
    )
    return materialize(turns, "chat-turns")


def agent_replies(
    turns: DataFrame,
    tables: Tables,
    promotion_book: PromotionBook,
    default_list: str = DEFAULT_LIST,
    use_cards: bool = False,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Return the ``action``, ``reply`` and listed ``skus`` for each classified turn.

    With ``use_cards``, pages are rendered as image cards. All products and figures in a reply come from the customer's
    own catalog; discounts are not calculated.
    """
    requests = turns.filter("customer_id IS NOT NULL").withColumn(
        "page", expr("IF(intent = 'search', 1, NULL)")
    )
    next_page_requests = (
        resolve_next_page_requests(requests, CHAT_KEYS)
        .drop("search_query", "page")
        .select("*", "continues.*")
        .drop("continues")
    )
    requests = materialize(
        requests.filter("intent != 'more'").unionByName(next_page_requests),
        "chat-requests",
    )

    menus = build_category_menus(
        requests.filter("intent = 'categories'").select(*TURN_KEYS, *CUSTOMER_KEY),
        tables,
        default_list,
    )
    pages, mentioned_products = _get_displayed_products(
        requests, tables, promotion_book, default_list, index
    )
    listings = _render_pages(pages, use_cards).unionByName(
        _render_answers(mentioned_products)
    )
    listings = listings.unionByName(_render_menus(menus), allowMissingColumns=True)

    unidentified_turns = turns.filter("customer_id IS NULL").selectExpr(
        *TURN_KEYS, "'unidentified' AS intent"
    )
    fallbacks = create_map(
        *(lit(text) for pair in FALLBACK_REPLIES.items() for text in pair)
    )
    reply = concat_ws(
        "\n",
        coalesce(
            "listing",
            fallbacks[expr("IF(page > 1, 'list_ended', intent)")],
            fallbacks["other"],
        ),
        when(col("wants_both_prices") & isnotnull("skus"), BASE_PRICE_NOTICE),
        when(col("asks_twice"), mentions.ONE_AT_A_TIME),
    )
    return (
        requests.unionByName(unidentified_turns, allowMissingColumns=True)
        .join(listings, TURN_KEYS, "left")
        .select(
            "log",
            "event_id",
            "customer_id",
            expr("intent AS action"),
            "search_query",
            "page",
            expr("coalesce(skus, array()) AS skus"),
            reply.alias("reply"),
        )
    )


def _with_first_request(messages: DataFrame) -> DataFrame:
    """Add the ``request`` to answer: the text before "y" if the rest is a standalone request, otherwise all of it."""
    cleaned_text = clean_text("text")
    request_text = trim(regexp_replace(cleaned_text, _PRICE_COMPARISON_PATTERN, ""))
    second_clause = regexp_extract(
        request_text, f"{mentions.AND}(?:(?:el|la|los|las) )?(.*)", 1
    )
    has_second_request = DEFAULT_PHRASES.lists(second_clause) | mentions.is_question(
        second_clause
    )
    first_request = when(
        col("asks_twice"), substring_index(request_text, mentions.AND, 1)
    ).otherwise(request_text)
    flagged = messages.withColumns(
        {
            "asks_twice": has_second_request,
            "wants_both_prices": request_text != cleaned_text,
        }
    )
    return flagged.withColumn(
        "request",
        when(DEFAULT_PHRASES.lists(cleaned_text), cleaned_text).otherwise(
            first_request
        ),
    )


def _get_displayed_products(
    requests: DataFrame,
    tables: Tables,
    promotion_book: PromotionBook,
    default_list: str,
    index: SearchIndex | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the products on displayed pages and the products that questions refer to, both with promotion labels."""
    request_cols = [*TURN_KEYS, *SESSION_KEY, "customer_id"]
    questions = requests.filter("mention IS NOT NULL")
    searches = (
        requests.selectExpr(*request_cols, "search_query", "page", "true AS is_shown")
        .union(questions.selectExpr(*request_cols, "mention.name", "1", "false"))
        .filter("search_query IS NOT NULL")
    )
    promotion_requests = requests.filter("intent = 'promotions'").selectExpr(
        *request_cols, "1 AS page", "true AS is_shown"
    )
    promotion_requests = with_route_store(
        promotion_requests.withColumn("store", expr("string(NULL)")),
        tables["customer_master"],
    )
    detailed_labeller, compact_labeller = (
        Labeller(promotion_book, tables["products"], style)
        for style in (DETAILED, COMPACT)
    )
    passthrough_cols = ["log", "sender", "is_shown"]
    page_cols = [
        *request_cols,
        "is_shown",
        "position",
        "total",
        "has_more",
        "sku",
        "name",
        "unit",
        "gross_price",
        "stock",
        "image",
    ]

    def materialize_pages(pages: DataFrame, *extra_cols: str) -> DataFrame:
        return materialize(pages.select(*page_cols, *extra_cols), "turn-pages")

    search_results, promotion_results = run_concurrently(
        tables.spark,
        lambda: materialize_pages(
            search_pages(searches, tables, default_list, index, passthrough_cols),
            "is_exact",
        ),
        lambda: materialize_pages(
            get_promotion_pages(
                promotion_requests, tables, compact_labeller, default_list, index
            ),
            "promo_label",
        ),
    )
    pages = search_results.unionByName(promotion_results, allowMissingColumns=True)
    mentioned_products = mentions.meant_products(questions, pages, ["log"]).join(
        questions.select(*TURN_KEYS, "intent"), TURN_KEYS
    )
    mentioned_products = materialize(mentioned_products, "meant-products")

    # Join labels on the turn keys so that products are shuffled only once, to the partition that renders the reply.
    unlabelled = search_results.filter("is_shown").unionByName(
        mentioned_products, allowMissingColumns=True
    )
    labels = materialize(
        detailed_labeller.labels_per(unlabelled, TURN_KEYS), "turn-labels"
    )
    label = try_element_at("labels", struct(*LABEL_KEY))
    return (
        pages.filter("is_shown")
        .join(labels, TURN_KEYS, "left")
        .withColumn("promo_label", coalesce("promo_label", label)),
        mentioned_products.join(labels, TURN_KEYS, "left").withColumn(
            "promo_label", label
        ),
    )


def _render_pages(pages: DataFrame, use_cards: bool) -> DataFrame:
    header = format_string(
        PAGE_HEADER, F.min("position"), F.max("position"), F.max("total")
    )
    footer = when(bool_or("has_more"), PAGE_FOOTER_WITH_MORE).otherwise(PAGE_FOOTER)
    listing = _concat_listing(
        header, product_cards() if use_cards else render_product_list(), footer
    )
    return pages.groupBy(*TURN_KEYS).agg(
        listing, collect_sorted("position", "sku").alias("skus")
    )


def _render_answers(mentioned_products: DataFrame) -> DataFrame:
    listing = _concat_listing(
        collect_sorted("place", mentions.format_answer(col("intent") == "stock"))
    )
    return mentioned_products.groupBy(*TURN_KEYS).agg(
        listing, collect_sorted("place", "sku").alias("skus")
    )


def _render_menus(menus: DataFrame) -> DataFrame:
    prices = (price_text(col(name)) for name in ("min_price", "max_price"))
    item = format_string(MENU_ITEM, "position", "category", "n_products", *prices)
    return menus.groupBy(*TURN_KEYS).agg(
        _concat_listing(lit(MENU_HEADER), collect_sorted("position", item))
    )


def _concat_listing(*parts: Column) -> Column:
    return concat_ws("\n", *parts).alias("listing")
