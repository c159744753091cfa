"""Round-trip tests for token files and their Elias-Fano encoded document boundaries."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from abasto.llm import queries
from abasto.llm.elias_fano import EliasFano
from abasto.llm.tasks import resolve_tokenizer_file
from abasto.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.corpora import collect_by_doc_id, documents, pack_token_ids, tokenize

WORD_TOKENIZER = "word_bpe_49k.json"


def expected_contents(texts: dict[int, str]) -> dict[int, dict]:
    contents, start = {}, 0
    for doc_id in sorted(texts):
        ids = [*tokenize(WORD_TOKENIZER, texts[doc_id]), 1]
        contents[doc_id] = {
            "start": start,
            "n_tokens": len(ids),
            "ids": pack_token_ids(ids),
        }
        start += len(ids)
    return contents


@given(
    st.lists(
        st.integers(0, 20) | st.integers(0, 5000) | st.integers(0, 2**64 - 1),
        max_size=600,
    ).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_select_skips_empty_blocks():
    values = np.r_[np.arange(2000), 10**7 + np.arange(2000)]
    assert EliasFano.encode(values).select(np.arange(4000)).tolist() == values.tolist()


def test_encoded_size_is_near_theoretical_minimum():
    boundaries = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    bits_per_value = 8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
    assert bits_per_value < np.log2(boundaries[-1] / len(boundaries)) + 2.5


def test_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select([2])


def test_edge_case_corpora_round_trip_in_doc_id_order(spark, corpus, tmp_path):
    docs, texts = corpus
    output_dir = str(tmp_path / "token files")
    write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_file(WORD_TOKENIZER),
        end_id=1,
        shard_tokens=100,
    )
    assert collect_by_doc_id(read_token_files(spark, output_dir)) == expected_contents(
        texts
    )


def test_large_token_ids_random_access_and_partial_shard_from_failed_task(
    spark, tmp_path
):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "big": 70_000}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(tokenizer_path := str(tmp_path / "tokenizer.json"))
    docs = documents(spark, {5: "big small", 900: "big big big"})
    output_dir = tmp_path / "files"
    manifest = write_token_files(
        docs, str(output_dir), tokenizer_path, end_id=1
    ).collect()

    last_shard = max(manifest, key=lambda shard: shard["last_doc_id"])
    with pa.OSFile(str(output_dir / last_shard["file"])) as file:
        assert ShardReader(file).ids_of(900).tolist() == [70_000, 70_000, 70_000, 1]
        with pytest.raises(KeyError):
            ShardReader(file).ids_of(899)

    # Simulate a truncated shard left by a task that failed mid-write.
    (output_dir / "shard-5-lost.tokens").write_bytes(b"\1\0")
    assert dict(
        read_token_files(spark, str(output_dir)).select("doc_id", "start").collect()
    ) == {5: 0, 900: 3}
    with pa.OSFile(str(output_dir / "shard-5-lost.tokens")) as file, pytest.raises(
        ValueError
    ):
        ShardReader(file)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer_path, end_id=1)


def test_token_file_contents_on_sample_data(spark, sample, sample_texts):
    assert collect_by_doc_id(queries.token_file_contents(spark, sample)) == {
        doc_id: {
            "start": row["start"],
            "n_tokens": row["n_tokens"],
            "ids_crc32": crc32(row["ids"]),
        }
        for doc_id, row in expected_contents(sample_texts).items()
    }
