"""Document loading, and the handling of malformed rows shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, make_valid_utf8, struct

from abasto.operators.ordering import first_per_key


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null ``doc_id``, keeping the row whose text sorts last.

    The duplicate check reads only the id column, so texts are not shuffled when the ids are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    return first_per_key(
        rows, ["doc_id"], [desc("row.text"), col("row").cast("string")]
    ).select("row.*")


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def to_utf8_bytes(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the sanitized UTF-8 ``bytes`` of each document, deduplicated by id."""
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long"), sanitized_text().cast("binary").alias("bytes")
    )


def hint_shuffle_hash(doc_metadata: DataFrame) -> DataFrame:
    """Request a shuffle hash join for a narrow per-document table that will be joined to the texts.

    The table grows with the corpus, so it must not be broadcast. Hashing each of its partitions avoids sorting texts.
    """
    return doc_metadata.hint("shuffle_hash")


def filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``selected_docs``, with their columns unchanged."""
    ids = hint_shuffle_hash(selected_docs.select(col("doc_id").alias("wanted_id")))
    return deduplicate_by_doc_id(docs).join(
        ids, col("doc_id") == ids["wanted_id"], "left_semi"
    )
