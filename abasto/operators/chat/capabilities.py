"""Migrations for the tenants' chat agent settings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, lit, transform, when

from abasto.functions.times import to_timestamp_ntz
from abasto.operators.changes import Revision

MEDIA_CAPABILITIES = ("VOICE_RECOGNITION", "IMAGE_ANALYSIS")
# The user recorded in audit columns for changes made by a migration.
MIGRATION_USER = "SYSM"


def make_editable(
    companies: DataFrame, capability_codes: Sequence[str], updated_by: str, as_of: date
) -> Revision:
    """Enable admin editing for the given capabilities where it is disabled. The report includes every capability."""

    def needs_update(capability: Column) -> Column:
        return capability["capability_code"].isin(*capability_codes) & capability[
            "is_editable_by_admin"
        ].eqNullSafe(False)

    def migrate_capability(capability: Column) -> Column:
        editable = capability.withField("is_editable_by_admin", lit(True))
        updated = editable.withField("updated_at", to_timestamp_ntz(as_of)).withField(
            "updated_by", lit(updated_by)
        )
        return when(needs_update(capability), updated).otherwise(capability)

    report_entries = transform(
        "capabilities",
        lambda capability: migrate_capability(capability).withField(
            "changed", needs_update(capability)
        ),
    )
    return Revision(
        companies.withColumn(
            "capabilities", transform("capabilities", migrate_capability)
        ),
        companies.select("tenant", inline(report_entries)),
    )
