"""Tenant message templates, as nested documents and in the flattened form that an agent fills in."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, get

from abasto.functions.text import non_empty
from abasto.operators.joins import join_settings

# Structs sort by their fields in order, nulls first, so each struct starts with its sort key.
_ORDERED_COMPONENTS = """
    sort_array(transform(filter(components, c -> c.template_id = template.template_id), c -> struct(
        c.sort_order, c.component_id, c.component_type, c.component_format, c.text_content,
        array_min(c.media) AS media,
        sort_array(c.examples) AS examples,
        sort_array(transform(c.buttons, b -> struct(
            b.sort_order, b.button_text, b.button_type, b.button_url, b.button_phone))) AS buttons
    ))) AS components
"""


def template_documents(companies: DataFrame) -> DataFrame:
    """Return one row per active, non-deleted template, with its ordered ``components``, buttons and examples."""
    return (
        companies.select("tenant", "components", explode("templates").alias("template"))
        .filter("template.active AND NOT template.is_deleted")
        .selectExpr("tenant", "template.*", _ORDERED_COMPONENTS)
        .drop("active", "is_deleted")
    )


def flatten_templates(documents: DataFrame) -> DataFrame:
    """Flatten each document to header, body, footer, variables and buttons, using the first component of each type."""

    def get_first_component(component_type: str) -> Column:
        return get(
            F.filter(
                "components",
                lambda component: component["component_type"] == component_type,
            ),
            0,
        )

    return documents.select(
        "tenant",
        "template_id",
        "name",
        "language",
        non_empty(get_first_component("HEADER")["text_content"]).alias("header_text"),
        non_empty(get_first_component("HEADER")["component_format"]).alias(
            "header_format"
        ),
        non_empty(get_first_component("BODY")["text_content"]).alias("body_text"),
        non_empty(get_first_component("FOOTER")["text_content"]).alias("footer_text"),
        coalesce(
            get_first_component("BODY")["examples"]["parameter_name"], array()
        ).alias("variables"),
        coalesce(
            get_first_component("BUTTONS")["buttons"]["button_text"], array()
        ).alias("buttons"),
    )


def find_templates(requests: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the tenant's templates whose name contains each request's ``input_text``, ignoring case; all if blank."""
    return (
        join_settings(requests, templates, how="inner")
        .filter(
            "contains(lower(coalesce(name, '')), lower(trim(coalesce(input_text, ''))))"
        )
        .drop("tenant", "input_text")
    )
