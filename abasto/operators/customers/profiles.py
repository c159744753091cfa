"""Customer profiles that the assistant uses to personalise its greeting."""

from pyspark.sql import DataFrame

from abasto.operators.customers.identity import resolve_customer_id
from abasto.operators.customers.purchases import (
    get_favourite_products,
    with_order_stats,
)
from abasto.operators.joins import skew_join
from abasto.sources.schemas import CUSTOMER_KEY
from abasto.sources.scratch import materialize
from abasto.sources.tables import Tables


def build_customer_profiles(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per request with the profile of the customer whose code or phone matches its ``input_text``.

    Only the requested customers' invoices are aggregated, and each profile is built once.
    """
    requests = materialize(
        resolve_customer_id(requests, "input_text", tables["customer_master"]),
        "identified-requests",
    )
    requested_customers = requests.select(*CUSTOMER_KEY).distinct()
    invoices = skew_join(
        tables["invoices"], requested_customers, CUSTOMER_KEY, "left_semi"
    )
    contacts = (
        tables["customer_master"]
        .join(requested_customers, CUSTOMER_KEY, "left_semi")
        .selectExpr(
            *CUSTOMER_KEY,
            "coalesce(name, legal_name) AS name",
            "coalesce(phone1, phone2, phone3) AS phone",
        )
    )
    favourites = get_favourite_products(
        invoices, tables["invoice_lines"], tables["products"], tables["companies"]
    )
    favourites = favourites.selectExpr(
        *CUSTOMER_KEY,
        *(
            f"{name} AS favourite_{name}"
            for name in ("sku", "name", "price", "category")
        ),
    )
    profiles = with_order_stats(contacts, invoices).join(
        favourites, CUSTOMER_KEY, "left"
    )
    profile_cols = [name for name in profiles.columns if name not in CUSTOMER_KEY]
    return skew_join(requests, profiles, CUSTOMER_KEY, "left").selectExpr(
        "call_id", "customer_id IS NOT NULL AS found", "customer_id", *profile_cols
    )
