"""Template messages that remind customers of an unfinished cart."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    create_map,
    expr,
    format_string,
    lit,
    regexp_extract_all,
    split,
    to_json,
    transform,
    when,
    zip_with,
)

from abasto.functions.money import price_text
from abasto.functions.text import non_empty
from abasto.operators.carts.views import get_live_carts
from abasto.operators.chat.templates import (
    find_templates,
    flatten_templates,
    template_documents,
)
from abasto.operators.joins import join_settings
from abasto.operators.ordering import first_per_key
from abasto.sources.schemas import CUSTOMER_KEY
from abasto.sources.tables import Tables

READY = "ready"
# Substring used to look up the reminder template by name.
REMINDER_TEMPLATE = "saldo"
# Marker line that tells the message sender to send a template.
SEND_MARKER = "[SEND_TEMPLATE:%s]"

_VARIABLE_PATTERN = r"\{\{([^{}]*)\}\}"


def cart_reminders(
    tables: Tables, as_of: date, template_name: str = REMINDER_TEMPLATE
) -> DataFrame:
    """Return one row per customer with a live cart: its ``outcome`` and, if ready, ``vars``, ``message`` and ``marker``.

    Values are substituted literally, so a name that looks like a template variable is not expanded again.
    """
    carts = get_live_carts(tables["carts"], as_of).select(
        *CUSTOMER_KEY, "cart_id", "total", "expires_at"
    )
    reminders = join_settings(
        tables["customer_master"].join(carts, CUSTOMER_KEY),
        _get_tenant_templates(tables["companies"], template_name),
    )
    variable_names = regexp_extract_all("body_text", lit(_VARIABLE_PATTERN), 1)
    outcome_sql = f"""
        CASE WHEN template_id IS NULL THEN 'no_template'
             WHEN phone IS NULL THEN 'no_phone'
             WHEN exists(vars, value -> coalesce(value, '') = '') THEN 'missing_value'
             ELSE '{READY}' END
    """
    reminders = reminders.withColumns(
        {
            "phone": coalesce(*map(non_empty, ("phone1", "phone2", "phone3"))),
            "vars": transform(
                variable_names, lambda name: _template_variable_values()[name]
            ),
        }
    ).withColumn("outcome", expr(outcome_sql))

    message_parts = zip_with(
        split("body_text", _VARIABLE_PATTERN),
        "vars",
        lambda text, value: concat_ws("", text, value),
    )
    request_json = to_json(
        expr("struct(template_name AS name, language AS lang, vars)"),
        {"ignoreNullFields": "false"},
    )
    marker = format_string(SEND_MARKER, request_json)
    message_columns = {
        "vars": col("vars"),
        "message": array_join(message_parts, ""),
        "marker": marker,
    }
    return reminders.select(
        "tenant",
        "customer_id",
        "cart_id",
        "phone",
        "template_id",
        "outcome",
        *(
            when(col("outcome") == READY, column).alias(name)
            for name, column in message_columns.items()
        ),
    )


def _get_tenant_templates(companies: DataFrame, name: str) -> DataFrame:
    """Return each tenant's first template, ordered by name, that has a body and whose name contains ``name``."""
    lookups = companies.selectExpr("tenant", "tenant AS owner").withColumn(
        "input_text", lit(name)
    )
    matches = find_templates(
        lookups, flatten_templates(template_documents(companies))
    ).filter("body_text IS NOT NULL")
    return first_per_key(matches, ["owner"], ["name", "template_id"]).selectExpr(
        "owner AS tenant",
        "template_id",
        "name AS template_name",
        "language",
        "body_text",
    )


def _template_variable_values() -> Column:
    """Map template variables to their values: the customer's name and route, and the cart's total and expiry date."""
    return create_map(
        lit("nombre"),
        coalesce("name", "legal_name"),
        lit("monto"),
        price_text(col("total")),
        lit("fecha"),
        expr("string(date(expires_at))"),
        lit("ruta"),
        expr("string(array_min(routes.route_id))"),
    )
