"""Tests that probe routing returns the same results as a direct lookup for any number of relays."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from abasto.llm import probe_routing
from abasto.llm.probe_routing import Route
from abasto.llm.substring_dedup import remove_repeated_words
from tests.llm.corpora import collect_by_doc_id, documents, generate_prose


@pytest.mark.parametrize("n_groups, relays", [(3, 0), (4, 1), (30, 3)])
def test_each_group_receives_exactly_its_repeated_block_keys(
    spark, monkeypatch, n_groups, relays
):
    monkeypatch.setattr(probe_routing, "FAN_IN", 3)
    route = Route.of(n_groups)
    rng = np.random.default_rng(n_groups)
    key_pool = route.keys(rng.integers(1 << 64, size=20 * n_groups, dtype=np.uint64))
    probes = [rng.choice(key_pool, 30 * bool(group)) for group in range(n_groups)]
    cells = pa.concat_tables(
        route.cells(pa.scalar(group), keys[::3], keys)
        for group, keys in enumerate(probes)
    )
    responses = (
        route.answers(spark.createDataFrame(cells).coalesce(2)).toArrow().to_pylist()
    )

    counts = Counter(np.concatenate(probes))
    block_keys = {key for keys in probes for key in keys[::3]}
    expected = {
        (group, key)
        for group, keys in enumerate(probes)
        for key in keys
        if counts[key] > 1 and key in block_keys
    }
    actual = [
        (row["group"], key)
        for row in responses
        for key in np.frombuffer(row["keys"], "<i8")
    ]
    assert sorted(actual) == sorted(expected)
    assert expected and route.relays == relays


def test_removes_repeated_passage_when_routed_through_relays(spark, monkeypatch):
    monkeypatch.setattr(probe_routing, "FAN_IN", 3)
    texts = [
        f"{generate_prose(n, 50)} {n} {generate_prose(99, 40) if n % 4 == 0 else ''}"
        for n in range(24)
    ]
    actual = collect_by_doc_id(
        remove_repeated_words(documents(spark, texts), group_bytes=1000)
    )
    assert {n: row["removed"] for n, row in actual.items()} == {
        n: [{"start": 51, "end": 91}] * (n % 4 == 0) for n in range(24)
    }
