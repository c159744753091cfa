import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_documents


@pytest.fixture(params=["odd rows", "no rows"])
def corpus(request, spark):
    """Return a documents DataFrame and the texts that the operators should read from it, keyed by ``doc_id``."""
    texts = EDGE_CASE_TEXTS if request.param == "odd rows" else {}
    return make_edge_case_documents(spark, texts), {
        doc_id: text or "" for doc_id, text in texts.items()
    }


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
