"""Tests for the corpus pipeline, using synthetic documents with a targeted case for each stage."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from abasto.llm.tasks import resolve_tokenizer_file
from abasto.sources.scratch import get_checkpoint_dir
from tests.llm.corpora import (
    collect_by_doc_id,
    make_edge_case_documents,
    generate_prose,
    tokenize,
)
from tests.support import read_table

PASSAGE = generate_prose(9, 80)
TEXTS = {
    1: generate_prose(1, 400),
    2: None,
    3: "too short",
    4: "again and " * 100,
    5: generate_prose(5, 300),
    6: generate_prose(5, 300),
    7: generate_prose(7, 300),
    8: generate_prose(7, 300).replace(" ", "  ").replace("t", "T"),
    9: f"{generate_prose(10, 200)}<{PASSAGE}>{generate_prose(11, 200)}",
    10: f"{generate_prose(12, 200)}[{PASSAGE}]",
    11: "",
    12: generate_prose(13, 40_000),
}


def tables(spark, directory, texts: dict) -> str:
    docs = make_edge_case_documents(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(f"{directory}/documents.parquet")
    spark.sql("SELECT 1L AS doc_id, 1 AS quality").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_removes_only_its_target_case(spark, tmp_path):
    source_dir = tables(spark, tmp_path, TEXTS)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    expected_ids_by_stage = [
        {1, 5, 6, 7, 8, 9, 10, 12},
        {1, 6, 7, 8, 9, 10, 12},
        {1, 6, 7, 9, 10, 12},
        {1, 6, 7, 9, 10, 12},
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        stage(spark, docs, source_dir).write.parquet(f"{source_dir}/{name}")
        input_docs, docs = docs, spark.read.parquet(f"{source_dir}/{name}")
        assert (
            docs.dtypes == input_docs.dtypes
            and collect_by_doc_id(docs).keys() == expected_ids
        )

    texts = {
        doc_id: TEXTS[doc_id].replace(PASSAGE, "")
        for doc_id in expected_ids_by_stage[-1]
    }
    assert {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in collect_by_doc_id(docs).items()
    } == {doc_id: (text, len(text)) for doc_id, text in texts.items()}
    token_counts_df = (
        corpus_pipeline.STAGES[-1][1](spark, docs, source_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(tokenize("byte_bpe_50k.json", text)) + 1 for n, text in texts.items()
    }


@pytest.mark.parametrize("texts", [{}, {1: TEXTS[1], 2: None}])
def test_full_run_leaves_only_stage_outputs_in_scratch_dir(spark, tmp_path, texts):
    scratch_dir = Path(get_checkpoint_dir(spark)) / "abasto" / "scratch"
    existing_paths = set(scratch_dir.glob("*"))
    pieces_df = corpus_pipeline.run(spark, tables(spark, tmp_path, texts))
    assert {row["doc_id"] for row in pieces_df.collect()} == {1} & set(texts)
    output_names = [
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ]
    assert sorted(output_names) == sorted(name for name, _ in corpus_pipeline.STAGES)


def test_written_sequences_decode_to_cleaned_texts_without_spark(spark, tmp_path):
    corpus_pipeline.write_training_data(
        spark, tables(spark, tmp_path, TEXTS), f"{tmp_path}/training"
    )
    pieces = defaultdict(list)
    for sequence in read_table(tmp_path / "training", "sequences"):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        for piece in sequence["pieces"]:
            pieces[piece["doc_id"]].append(
                (piece["start"], ids[piece["offset"] :][: piece["length"]])
            )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file("byte_bpe_50k.json")))
    decoded = {
        n: tokenizer.decode([i for _, ids in sorted(parts) for i in ids][:-1])
        for n, parts in pieces.items()
    }
    assert decoded == {
        row["doc_id"]: row["text"]
        for row in read_table(tmp_path / "training", "documents")
    }
    assert decoded == {
        doc_id: TEXTS[doc_id].replace(PASSAGE, "") for doc_id in (1, 6, 7, 9, 10, 12)
    }
