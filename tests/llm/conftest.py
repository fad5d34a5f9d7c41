from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_URLS


@pytest.fixture(scope="session")
def corpus_folder(tmp_path_factory) -> str:
    """Path to a copy of the smallest sample corpus with edge-case texts, URLs and labels added."""
    source_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": 10_000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": 10_000 + i, "url": url} for i, url in enumerate(EDGE_CASE_URLS)
        ],
        "labels": [
            {"doc_id": None, "toxic": 1, "quality": 0},
            {"doc_id": 10_000},
            {"doc_id": -5, "toxic": 0},
        ],
    }
    for name, rows in edge_case_rows.items():
        sample_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus_folder) -> dict[int, str | None]:
    """Texts of the test corpus, keyed and ordered by document id."""
    documents = pq.read_table(f"{corpus_folder}/documents.parquet").sort_by("doc_id")
    return dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
