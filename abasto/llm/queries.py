"""Queries that run the operators on a directory of tables with production settings.

Each query takes a session and the directory containing ``documents.parquet``, and returns counts and digests so that
runs can be compared without storing their texts or token ids. Vocabulary files are read from ``tokenizer_dir``, which
defaults to the directory given by ``TOKENIZER_DIR``.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_replace,
    sha2,
    size,
    trim,
)

from abasto.llm import bpe
from abasto.llm.corpus import read_table
from abasto.llm.exact_dedup import find_exact_duplicates
from abasto.llm.licenses import scan_licenses
from abasto.llm.minmax_hash import cluster_similar_documents
from abasto.llm.packing import tokenize_and_split, pack
from abasto.llm.periodic_runs import collapse_runs
from abasto.llm.quality import fit_quality_rules
from abasto.llm.simhash import find_near_duplicates
from abasto.llm.substring_dedup import remove_repeated_words
from abasto.llm.suffix_dedup import remove_repeated_bytes
from abasto.llm.tasks import resolve_tokenizer_file
from abasto.llm.token_files import read_token_files, write_token_files
from abasto.llm.whitening import fit_whitening, compute_moments
from abasto.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
REPEAT_BYTES = 200
REPEAT_WORDS = 35
WHITENED_COMPONENTS = 32
RUN_PERIODS = 4
RUN_WORDS = 6
MIN_JACCARD = 0.85
JACCARD_SHINGLE_WORDS = 5


def packed_sequences(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens and return the position of each piece."""
    return packing_layout(read_table(spark, source, "documents"), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute :func:`packed_sequences` for a DataFrame, replacing token ids with their checksum before any shuffle."""
    pieces_df = tokenize_into_pieces(docs, tokenizer_dir)
    return pack(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document, append the end token and split the ids into pieces that fit in a sequence."""
    return tokenize_and_split(
        docs,
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        end_id=2,
    )


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the ids and the decoded bytes."""
    ranks_path = resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    tokens_df = bpe.round_trip(read_table(spark, source, "documents"), ranks_path)
    # Casting the whole array writes a single buffer, such as "[1, 2]", instead of allocating a string per id.
    return tokens_df.withColumn(
        "listed", expr("binary(replace(string(ids), ','))")
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(expr("substring(listed, 2, length(listed) - 2)"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ``doc_id`` in its near-duplicate group."""
    groups_df = find_near_duplicates(
        read_table(spark, source, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_contents(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files to ``output`` (default: a new shared directory) and summarize their contents."""
    output = output or new_scratch_path(spark, "token-files")
    tokenizer_path = resolve_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        read_table(spark, source, "documents"), output, tokenizer_path, end_id=1
    )
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_bytes_removed(spark: SparkSession, source: str) -> DataFrame:
    """Remove every repeated 200-byte substring and summarize the removals per document."""
    return remove_repeated_bytes(
        read_table(spark, source, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the model fitted to ``labels``."""
    docs = read_table(spark, source, "documents")
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rules = fit_quality_rules(docs, read_table(spark, source, "labels"))
    return rules.assess(docs).select(
        "doc_id", *stat_columns, "base_failed", "kept", "score"
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """For each document, return the id of the retained copy, the size of its duplicate group and its text digest."""
    return find_exact_duplicates(
        read_table(spark, source, "documents"), text_sha256=sha2("bytes", 256)
    )


def repeated_words_removed(spark: SparkSession, source: str) -> DataFrame:
    """Remove every repeated 35-word sequence and summarize the removals per document."""
    return remove_repeated_words(
        read_table(spark, source, "documents"), REPEAT_WORDS
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        _words_digest().alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses that each document mentions by name (its base labels) or quotes."""
    return scan_licenses(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_names AS n_base",
        "first_name_word AS first_word",
        "last_name_word AS last_word",
        "array_join(name_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def similar_document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's shingle count and the smallest ``doc_id`` in its near-duplicate group, which is kept."""
    groups_df = cluster_similar_documents(
        read_table(spark, source, "documents"), MIN_JACCARD, JACCARD_SHINGLE_WORDS
    )
    return groups_df.withColumn("kept", expr("doc_id = component_id"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its run with the most periods, and digests of all runs and the collapsed text.

    Ties go to the first run. The run columns are null for a document without runs.
    """
    max_exponent_run_sql = "aggregate(runs, get(runs, 0), (a, b) -> IF(b.length * a.period > a.length * b.period, b, a))"
    serialized_runs_sql = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, chr(10))), '')"
    return (
        collapse_runs(docs, RUN_PERIODS, RUN_WORDS)
        .withColumn("run", expr(max_exponent_run_sql))
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "run.*",
            expr("1000 * run.length DIV run.period AS exponent_milli"),
            sha2(expr(serialized_runs_sql), 256).alias("runs_sha256"),
            _words_digest().alias("collapsed_sha256"),
        )
    )


def whitening_report(embeddings: DataFrame) -> DataFrame:
    """Return one row per valid ``embedding`` and leading ``component`` (1-based), keeping the other input columns.

    Each row has the ``whitened`` coordinate, the fraction of variance ``explained`` by the component, and the
    ``identity_error``: the distance between the recomputed covariance of all whitened vectors and the identity matrix.
    """
    model = fit_whitening(embeddings, max_components=WHITENED_COMPONENTS)
    whitened_df = model.apply(embeddings).drop("embedding")
    identity_error = compute_moments(
        whitened_df, "whitened", np.zeros_like(model.variances)
    ).distance_from_white()
    explained_ratios = lit(model.explained.tolist()).cast("array<double>")
    component_index = col("_coordinate")
    return (
        whitened_df.select("*", posexplode("whitened").alias("_coordinate", "_value"))
        .withColumns(
            {
                "whitened": col("_value"),
                "component": component_index + 1,
                "explained": explained_ratios[component_index],
            }
        )
        .withColumn("identity_error", lit(identity_error))
        .drop("_coordinate", "_value")
    )


def _words_digest() -> Column:
    """Return the SHA-256 digest of the words in ``text``, joined by single spaces."""
    return sha2(
        trim(regexp_replace("text", r" [\x09-\x0D ]+|[\x09-\x0D][\x09-\x0D ]*", " ")),
        256,
    )


def _total_span_length(spans_col: str) -> Column:
    return expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
