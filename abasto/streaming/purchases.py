"""Incremental updates to the purchase history as invoice lines arrive and old sales leave the retention window."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from abasto.functions.money import MONEY_SUM_TYPE
from abasto.functions.times import to_timestamp_ntz
from abasto.operators.changes import with_match_flag
from abasto.operators.customers.purchases import (
    PURCHASE_KEYS,
    purchase_history,
    get_sold_lines,
)
from abasto.operators.joins import prefilter_by_values
from abasto.sources.scratch import materialize
from abasto.sources.store import Append, TableChange, VersionedStore, Upsert, Version

HISTORY_TABLE = "purchase_history"
# Each transaction's contribution per customer and product. Needed because invoices can span batches and later expire.
COUNTED_SALES_TABLE = "counted_sales"
# Version metadata key for the start of the retention window.
HISTORY_SINCE_TABLE = "history_since"

_TRANSACTION_KEY = ["tx_no", *PURCHASE_KEYS]


@dataclass(frozen=True)
class PurchaseHistoryUpdater:
    """Merges a batch of lines for ``invoices`` issued on or after ``since``, reading and writing only affected rows."""

    invoices: DataFrame
    since: datetime

    def __call__(
        self, lines: DataFrame, latest_version: Version
    ) -> dict[str, TableChange]:
        invoices = prefilter_by_values(
            self._in_period(self.invoices), lines.select("tx_no"), "tx_no"
        )
        sales = (
            get_sold_lines(invoices, lines)
            .groupBy(*_TRANSACTION_KEY, "issued_at")
            .agg(F.sum("qty").alias("qty"))
        )
        sales = materialize(sales, "new-sales")

        if HISTORY_TABLE in latest_version:
            counted_keys = (
                prefilter_by_values(
                    latest_version.read(COUNTED_SALES_TABLE),
                    sales.select("tx_no"),
                    "tx_no",
                )
                .select(_TRANSACTION_KEY)
                .distinct()
            )
            flagged_sales = with_match_flag(
                sales, counted_keys, _TRANSACTION_KEY, "is_counted"
            )
            history_delta = purchase_history(
                flagged_sales.withColumn("tx_no", expr("IF(is_counted, NULL, tx_no)"))
            )
            stored_history = prefilter_by_values(
                latest_version.read(HISTORY_TABLE),
                sales.select("customer_id"),
                "customer_id",
            )
            history = (
                history_delta.unionByName(
                    stored_history.join(
                        sales.select(PURCHASE_KEYS).distinct(),
                        PURCHASE_KEYS,
                        "left_semi",
                    )
                )
                .groupBy("tenant", "customer_id", "sku")
                .agg(
                    F.sum("qty").cast(MONEY_SUM_TYPE).alias("qty"),
                    F.sum("n_purchases").alias("n_purchases"),
                    F.max("last_purchase").alias("last_purchase"),
                )
            )
        else:
            history = purchase_history(sales)
        return {
            HISTORY_TABLE: Upsert(history, PURCHASE_KEYS, cluster_by="customer_id"),
            COUNTED_SALES_TABLE: Append(sales, cluster_by="tx_no"),
        }

    def expire(self, store: VersionedStore) -> None:
        """Publish a version without the expired sales if the retention window has advanced since the last run."""
        latest_version = store.latest()
        previous_since = datetime.fromisoformat(
            latest_version.notes.get(HISTORY_SINCE_TABLE, self.since.isoformat())
        )
        if self.since < previous_since:
            raise ValueError(
                f"{store.root} no longer has the sales before {previous_since}"
            )
        if self.since > previous_since:
            sales = latest_version.read(COUNTED_SALES_TABLE)
            affected_keys = (
                sales.filter(col("issued_at") < to_timestamp_ntz(self.since))
                .select(PURCHASE_KEYS)
                .distinct()
            )
            retained_sales = self._in_period(sales).join(
                affected_keys, PURCHASE_KEYS, "left_semi"
            )
            changes = {
                HISTORY_TABLE: Upsert(
                    purchase_history(retained_sales),
                    PURCHASE_KEYS,
                    affected_keys,
                    cluster_by="customer_id",
                ),
                COUNTED_SALES_TABLE: Upsert(
                    retained_sales, PURCHASE_KEYS, affected_keys, cluster_by="tx_no"
                ),
            }
            store.publish(
                latest_version, changes, **{HISTORY_SINCE_TABLE: self.since.isoformat()}
            )

    def _in_period(self, df: DataFrame) -> DataFrame:
        return df.filter(col("issued_at") >= to_timestamp_ntz(self.since))
