"""Parse vision and speech model responses for customers' photos and voice notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    struct,
    when,
)

from abasto.functions.json_text import parse_json_object, get_string, to_string_array

# Sentinel values that the speech model returns instead of a transcript.
NO_SPEECH_MARKERS = ("[AUDIO_INAUDIBLE]", "[SIN_VOZ]")

# Fields requested from the vision model, and the defaults used when they are missing.
IMAGE_FIELDS = (
    "tipo_producto",
    "marca",
    "descripcion_breve",
    "palabras_clave_busqueda",
    "confianza",
)
UNKNOWN_PRODUCT = "Desconocido"
LOW_CONFIDENCE = "baja"

_RESPONSE_SCHEMA = "content variant, response variant, text variant"
_BASIC_WHITESPACE = " \t\r\n"
_UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def _extract_answer_text(response: Column) -> Column:
    """Extract the answer text, which is in one of three fields depending on the provider."""
    return coalesce(
        get_string(response["content"], "$.parts[0].text"),
        get_string(response["response"], "$.text"),
        get_string(response["text"]),
    )


def with_transcript(events: DataFrame) -> DataFrame:
    """Add ``transcript``: the text of the event's voice note, or null if it is missing or inaudible."""
    text = btrim(_extract_answer_text(col("_response")), lit(_BASIC_WHITESPACE))
    return (
        events.withColumn(
            "_response", parse_json_object(col("audio_response"), _RESPONSE_SCHEMA)
        )
        .withColumn("transcript", when(~text.isin("", *NO_SPEECH_MARKERS), text))
        .drop("_response")
    )


def with_image_result(events: DataFrame) -> DataFrame:
    """Add ``photo``: the product attributes and a ``search_query``, or null if the answer is not a JSON object."""
    text = coalesce(_extract_answer_text(col("_response")), "image_response")
    json_text = btrim(
        replace(regexp_replace(text, "(?i)```json", ""), lit("```")),
        lit(_UNICODE_WHITESPACE),
    )
    answer = parse_json_object(
        col("_text"), ", ".join(f"{name} variant" for name in IMAGE_FIELDS)
    )

    product_type, brand, description, keywords, confidence = (
        col("_answer")[name] for name in IMAGE_FIELDS
    )
    product_type = get_string(product_type)
    brand = get_string(brand)
    # Models often return the literal string "null" when the brand is unreadable.
    query = when(
        brand != "null",
        btrim(concat_ws(" ", product_type, brand), lit(_UNICODE_WHITESPACE)),
    )
    photo = struct(
        coalesce(product_type, lit(UNKNOWN_PRODUCT)).alias("product_type"),
        brand.alias("brand"),
        coalesce(get_string(description), lit("")).alias("description"),
        coalesce(to_string_array(keywords), array()).alias("keywords"),
        coalesce(get_string(confidence), lit(LOW_CONFIDENCE)).alias("confidence"),
        query.when(product_type != UNKNOWN_PRODUCT, product_type)
        .otherwise("")
        .alias("search_query"),
    )
    return (
        events.withColumn(
            "_response", parse_json_object(col("image_response"), _RESPONSE_SCHEMA)
        )
        .withColumn("_text", json_text)
        .withColumn("_answer", answer)
        .withColumn("photo", when(isnotnull("_answer"), photo))
        .drop("_response", "_text", "_answer")
    )
