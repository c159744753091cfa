"""Resolve product mentions in questions and orders, by name or by item number in the last list shown."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    isnull,
    length,
    lit,
    regexp_extract,
    right,
    struct,
    substring_index,
    when,
)

from abasto.functions.money import to_money, price_text
from abasto.functions.text import strip_accents, non_empty
from abasto.operators.chat.intents import (
    classify_messages,
    resolve_next_page_requests,
    with_text,
)
from abasto.operators.chat.replies import search_pages
from abasto.operators.joins import prefilter_by_values, skew_join
from abasto.operators.ordering import balanced_block_id, with_preceding_aggregates
from abasto.operators.promotions.labels import Labeller
from abasto.settings import CURRENCY_SIGN, DEFAULT_LIST, PAGE_SIZE
from abasto.sources.schemas import CUSTOMER_KEY, SESSION_KEY
from abasto.sources.scratch import materialize
from abasto.sources.tables import Tables

# Customer phrases, in lower case without accents.
STOCK_QUESTIONS = ("stock", "cuanto hay", "cuanto stock hay", "cuantas unidades")
PRICE_QUESTIONS = ("precio", "cuanto cuesta")
ORDER_VERBS = ("dame", "ponme", "agrega")
ORDINALS = ("primero", "segundo", "tercero", "cuarto", "quinto")

# Reply templates.
STOCK_REPLY = "De *%s* hay %s en existencia."
PRICE_REPLY = f"*%s* cuesta {CURRENCY_SIGN}%s, con impuesto."
NO_PRODUCT_REPLY = "No ubico ese producto. Escribe *busco* y su nombre, y luego pregúntame por su número."
ONE_AT_A_TIME = "Atendí solo tu primera consulta; envíame la otra en un mensaje aparte."

AND = " y "
_POINTER = rf"(?:^| )(?:del|el|numero) ([0-9]+|{'|'.join(ORDINALS)})(?: |$)"
_QUESTION = rf"\A(?:dame el )?({'|'.join(STOCK_QUESTIONS + PRICE_QUESTIONS)})(?: del ([0-9]+)| de (.+))?\z"
_ORDER = rf"\A(?:{'|'.join(ORDER_VERBS)}) ([0-9]{{1,9}}) (?:del ([0-9]+|{'|'.join(ORDINALS)})|(?:de )?(.+))\z"


def resolve_product_questions(
    messages: DataFrame,
    tables: Tables,
    labeller: Labeller,
    default_list: str = DEFAULT_LIST,
) -> DataFrame:
    """Return one row per stock or price question and matched product, or one row at ``position`` 0 if none matches.

    A question without a number or name applies to the whole last list. Only the first request in a message is answered.
    """
    questions, products = _resolve_mentions(
        messages, question(col("words")), tables, default_list
    )
    question_products = questions.join(
        labeller.with_label(products).drop(*CUSTOMER_KEY), "event_id", "left"
    )

    is_stock = col("asked").isin(*STOCK_QUESTIONS)
    answer = when(isnull("sku"), NO_PRODUCT_REPLY).otherwise(format_answer(is_stock))
    return question_products.select(
        "event_id",
        expr("coalesce(place, 0) AS position"),
        when(is_stock, "stock").otherwise("price").alias("kind"),
        "sku",
        "name",
        when(is_stock, col("stock")).alias("stock"),
        *(
            when(~is_stock, col(column)).alias(column)
            for column in ("gross_price", "promo_label")
        ),
        concat_ws("\n", answer, when(col("words").contains(AND), ONE_AT_A_TIME)).alias(
            "reply"
        ),
    )


def resolve_orders(
    messages: DataFrame, tables: Tables, default_list: str = DEFAULT_LIST
) -> DataFrame:
    """Return one row per order with its ``qty``, plus ``sku`` and ``unit_price`` (null if the product is unresolved).

    A name resolves to the top search result, and only if that result contains every word of the name.
    """
    orders, products = _resolve_mentions(
        messages, _extract_mention(col("words"), _ORDER), tables, default_list
    )
    matched_products = products.filter("NOT is_named OR place = 1 AND is_exact").select(
        "event_id", "sku", "gross_price"
    )
    return orders.join(matched_products, "event_id", "left").select(
        "event_id",
        *CUSTOMER_KEY,
        to_money(col("asked")).alias("qty"),
        "sku",
        to_money(col("gross_price")).alias("unit_price"),
    )


def question(words: Column) -> Column:
    """Extract the mention from a message whose first request is a known stock or price question; otherwise null."""
    return _extract_mention(substring_index(words, AND, 1), _QUESTION)


def is_question(words: Column) -> Column:
    return strip_accents(substring_index(words, AND, 1)).rlike(_QUESTION)


def extract_free_text_mention(words: Column, name: Column) -> Column:
    """Extract the mention from a free-text question: an item number anywhere in the text, falling back to ``name``."""
    number = _parse_number(non_empty(regexp_extract(strip_accents(words), _POINTER, 1)))
    return struct(
        words.alias("asked"),
        number.alias("number"),
        when(number.isNull(), name).alias("name"),
    )


def format_answer(is_stock: Column) -> Column:
    """Format a product's stock reply if ``is_stock``, otherwise its price and promotions."""
    name = coalesce("name", "sku")
    price_reply = concat_ws(
        "\n",
        format_string(PRICE_REPLY, name, price_text(col("gross_price"))),
        "promo_label",
    )
    return when(is_stock, format_string(STOCK_REPLY, name, "stock")).otherwise(
        price_reply
    )


def meant_products(
    mentions: DataFrame, pages: DataFrame, log_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the products that each ``mention`` refers to, with their position (``place``) on the result page.

    A mention by name uses the message's own result page; any other uses the session's last page with ``is_shown`` set.
    The ``log_keys`` columns distinguish logs that have independent sessions and event ids.
    """
    session_keys = [*SESSION_KEY, *log_keys]
    shown_pages = pages.filter("is_shown").select("event_id", *session_keys).distinct()
    mention_events = mentions.select(
        "event_id", *session_keys, "customer_id", "mention"
    )
    timeline = mention_events.unionByName(shown_pages, allowMissingColumns=True)
    last_list_agg = {"last_list": expr("IF(mention IS NULL, event_id, NULL)")}
    page_refs = (
        with_preceding_aggregates(
            timeline,
            session_keys,
            balanced_block_id(timeline, session_keys, "event_id"),
            ["event_id"],
            maxima=last_list_agg,
        )
        .filter("mention IS NOT NULL")
        .selectExpr(
            "event_id",
            *log_keys,
            *CUSTOMER_KEY,
            "mention.number",
            "mention.name IS NOT NULL AS is_named",
            "nvl2(mention.name, event_id, last_list) AS page_id",
        )
    )
    page_refs = materialize(page_refs, "page-pointers")
    page_items = prefilter_by_values(
        pages, page_refs.select("page_id"), "event_id"
    ).selectExpr(
        "event_id AS page_id",
        *log_keys,
        f"(position - 1) % {PAGE_SIZE} + 1 AS place",
        "sku",
        "name",
        "stock",
        "gross_price",
        "is_exact",
    )
    return skew_join(page_refs, page_items, ["page_id", *log_keys]).filter(
        "coalesce(number = place, true)"
    )


def _extract_mention(words: Column, pattern: str) -> Column:
    """Extract the pattern's three capture groups as an ``asked``, ``number``, ``name`` struct, or null if no match."""
    asked, number, name = (
        non_empty(regexp_extract(strip_accents(words), pattern, group))
        for group in (1, 2, 3)
    )
    # Take the name from the original text to preserve its accents.
    name = when(name.isNotNull(), right(words, length(name)))
    mention = struct(
        asked.alias("asked"), _parse_number(number).alias("number"), name.alias("name")
    )
    return when(asked.isNotNull(), mention)


def _parse_number(token: Column) -> Column:
    """Parse digits or an ordinal word. A number that overflows an int becomes 0, which matches no list item."""
    return coalesce(token.try_cast("int"), array_position(lit(list(ORDINALS)), token))


def _resolve_mentions(
    messages: DataFrame, mention: Column, tables: Tables, default_list: str
) -> tuple[DataFrame, DataFrame]:
    """Return identified senders' messages that contain a mention, and the matched products with their ``place``."""
    turns = classify_messages(
        with_text(messages).filter("text IS NOT NULL"), tables["customer_master"]
    )
    turns = turns.filter("customer_id IS NOT NULL").select(
        "event_id",
        *SESSION_KEY,
        "customer_id",
        "words",
        "intent",
        "search_query",
        "page",
        mention.alias("mention"),
    )
    turns = materialize(turns, "chat-turns")
    mentions = turns.filter("mention IS NOT NULL")

    request_columns = ["event_id", *SESSION_KEY, "customer_id"]
    list_requests = turns.filter("intent = 'search'").select(
        *request_columns, "search_query", "page"
    )
    list_requests = list_requests.union(
        resolve_next_page_requests(turns).select(
            *request_columns, "continues.search_query", "continues.page"
        )
    )
    searches = (
        _filter_referenceable_lists(list_requests, mentions)
        .selectExpr(*request_columns, "search_query", "page", "true AS is_shown")
        .union(mentions.selectExpr(*request_columns, "mention.name", "1", "false"))
        .filter("search_query IS NOT NULL")
    )
    pages = search_pages(
        searches, tables, default_list, carried=["sender", "is_shown"]
    ).select(
        "event_id",
        *SESSION_KEY,
        "is_shown",
        "position",
        "sku",
        "name",
        "stock",
        "gross_price",
        "is_exact",
    )
    pages = materialize(pages, "chat-pages")
    return mentions.select(
        "event_id", *CUSTOMER_KEY, "words", "mention.asked"
    ), meant_products(mentions, pages)


def _filter_referenceable_lists(
    list_requests: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Keep the list requests that a mention can refer to: those up to the session's last mention without a name."""
    session_cutoffs = (
        mentions.filter("mention.name IS NULL")
        .groupBy(*SESSION_KEY)
        .agg(F.max("event_id").alias("last_pointer"))
    )
    return (
        skew_join(list_requests, session_cutoffs, SESSION_KEY)
        .filter("event_id <= last_pointer")
        .drop("last_pointer")
    )
