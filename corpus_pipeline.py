"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All but the last preserve
their input columns. Edge cases are handled as described in :mod:`abasto.llm`: null text is treated as empty, rows
without a ``doc_id`` are dropped, and rows that share a ``doc_id`` count as a single document.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py hdfs:///corpus hdfs:///training
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from abasto.llm.corpus import (
    deduplicate_by_doc_id,
    filter_by_doc_ids,
    hint_shuffle_hash,
    read_table,
)
from abasto.llm.exact_dedup import find_exact_duplicates
from abasto.llm.packing import assemble_sequences, pack
from abasto.llm.quality import fit_quality_rules
from abasto.llm.queries import (
    MAX_BIT_DISTANCE,
    REPEAT_BYTES,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    packing_layout,
    tokenize_into_pieces,
)
from abasto.llm.simhash import find_near_duplicates
from abasto.llm.suffix_dedup import remove_repeated_bytes
from abasto.llm.tasks import materialize_step
from abasto.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including empty ones. The trees are fitted on the ``labels`` table."""
    return fit_quality_rules(docs, read_table(spark, sf_dir, "labels")).keep(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ``doc_id``."""
    return filter_by_doc_ids(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the document with the smallest ``doc_id`` in each group."""
    return filter_by_doc_ids(
        docs,
        find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).filter(
            "doc_id = component_id"
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings on character boundaries and recompute ``n_chars``. No document is dropped."""
    deduplicated = remove_repeated_bytes(docs, REPEAT_BYTES, whole_characters=True)
    metadata = (
        deduplicate_by_doc_id(docs)
        .drop("text", "n_chars")
        .select("doc_id", struct("*").alias("row"))
    )
    text = col("kept").cast("string")
    updated_columns = {"text": text, "n_chars": length(text).cast("long")}
    return deduplicated.join(hint_shuffle_hash(metadata), "doc_id").select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document pieces into sequences of at most 1024 tokens. An empty text yields only its end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is materialized as Parquet and read by the next stage."""
    return _run_stages(STAGES, spark, sf_dir)


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the cleaned ``documents.parquet`` and the packed ``sequences.parquet``, which includes the token ids.

    The sequences match the layout returned by :func:`run`.
    """
    docs = _run_stages(STAGES[:-1], spark, sf_dir)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    assemble_sequences(pack(tokenize_into_pieces(docs), SEQUENCE_TOKENS)).write.parquet(
        f"{output_dir}/sequences.parquet"
    )


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("source", help="folder of documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="new folder for the cleaned documents and the packed sequences"
    )
    options = parser.parse_args()
    write_training_data(
        build_session("corpus pipeline"), options.source, options.output
    )
