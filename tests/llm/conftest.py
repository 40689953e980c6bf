"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

_TEXT, _ID = pa.string(), pa.int64()
_SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "labels": {"doc_id": _ID, "toxic": pa.int32()},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "conversations": {"conv_id": _ID, "turn": _ID, "role": _TEXT, "text": _TEXT},
}


@pytest.fixture(scope="session")
def corpus_folder(tmp_path_factory):
    """Return a function that writes a corpus directory from rows keyed by table name.

    Omitted tables are written empty, and missing values are null.
    """

    def write_corpus(**tables):
        folder = tmp_path_factory.mktemp("corpus")
        for name, columns in _SCHEMAS.items():
            rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, pa.schema(columns)),
                folder / f"{name}.parquet",
            )
        return str(folder)

    return write_corpus
