"""Small synthetic corpora for the tests."""

import random
import struct
from collections.abc import Mapping
from contextlib import AbstractContextManager
from functools import cache
from unittest.mock import patch

import duckdb
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from abasto.llm import arrays
from abasto.llm.tasks import resolve_tokenizer_file

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bytes",
    "row",
    "count",
    "start",
    "length",
    "ids",
    "kept",
    "score",
    "group",
    "anchor",
    "fingerprint",
    "keep_id",
    "wanted_id",
    "verdict",
    "label",
    "words",
    "_rank",
    "_key_hash",
    "odd.name",
)

working_bytes_strategy = st.just(arrays.WORKING_BYTES) | st.integers(1, 9)


def patch_working_bytes(n_bytes: int) -> AbstractContextManager:
    """Patch the chunk size to ``n_bytes``, in this process only, so that short texts are chunked like very long ones."""
    return patch.object(arrays, "WORKING_BYTES", n_bytes)


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words with almost no repeated trigrams."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "mo",
        "ñe",
        "lu",
        "ké",
        "so",
        "van",
        "der",
        "pi",
        "qua",
        "ß",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = {
    -(2**63): "the least id",
    -5: None,
    0: "",
    1: " \t\r\n\v\f ",
    2: "one",
    3: "It's Größe   世界 🙂🙂 we'll　 see\x00\x1c ... 12 345\n\n  end ",
    4: generate_prose(1, 300),
    5: generate_prose(1, 300),
    6: generate_prose(1, 300).replace(" ", "  ", 3) + " tail",
    7: "a" * 1500,
    8: "na " * 400,
    9: "Released under the MIT License.\nReleased under the MIT License.",
    10: None,
    2**63 - 1: generate_prose(2, 200_000),
}


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | list[str | None]
) -> DataFrame:
    rows = list(texts.items() if isinstance(texts, Mapping) else enumerate(texts))
    return _make_documents_df(spark, rows)


def make_edge_case_documents(
    spark: SparkSession, texts: Mapping[int, str | None] = EDGE_CASE_TEXTS
) -> DataFrame:
    """Return ``texts`` plus duplicate rows, null texts for existing ids, a null id, and conflicting null columns."""
    duplicates = [(doc_id, text) for doc_id, text in list(texts.items())[:8]] + [
        (doc_id, None) for doc_id in texts
    ]
    df = _make_documents_df(
        spark, [*duplicates, *texts.items(), (None, "nobody's text")] if texts else []
    )
    return df.select(
        "*", *(lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}


def query_documents(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()


def tokenize(tokenizer_name: str, text: str) -> list[int]:
    return _tokenizer(tokenizer_name).encode(text, add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_file(name)))


def _make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)
