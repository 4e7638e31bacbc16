"""Synthetic corpus fixtures."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import edge_case_texts, generate_document

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


@pytest.fixture(scope="session")
def corpus() -> list[dict]:
    """Build documents: IDs 0-89 clean, 90-119 toxic, 120-121 duplicates of ID 0, then edge cases."""
    rng = random.Random(1)
    texts = [generate_document(rng, 4, 60) for _ in range(90)]
    # The insults are synthetic test data.
    texts += [f"{generate_document(rng)} You worthless idiot." for _ in range(30)]
    texts += [texts[0], texts[0].replace("\n", " "), *edge_case_texts()]
    sources = ("web", "books", "Z", "é", "", None)
    return [
        {"doc_id": doc_id, "text": text, "source": sources[doc_id % len(sources)]}
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def corpus_folder(corpus: list[dict], tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the corpus to a data directory, with labels for the clean and toxic documents."""
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 90)} for doc_id in range(120)
    ] + [{"doc_id": 120}]
    return _write(tmp_path_factory.mktemp("corpus"), corpus, labels)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory with empty tables."""
    return _write(tmp_path_factory.mktemp("no-corpus"), [], [])


def _write(data_dir: Path, documents: list[dict], labels: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)
