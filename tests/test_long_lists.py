"""Tests for index lookups in key lists that are too large to rehash for every batch."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from clickmill.functions import vectors


@pytest.mark.parametrize("kind", [pa.int64(), pa.string()])
def test_large_key_list_is_hashed_once(kind, monkeypatch):
    indexed_keys = pa.array([2**62 + n for n in (7, *range(30_000))]).cast(kind)
    query_keys = pa.array(
        [2**62 + 7, None, 5, 2**62 + 29_999, 2**62 + 8, 2**62 + 7]
    ).cast(kind)
    expected = pc.index_in(query_keys, value_set=indexed_keys).fill_null(-1).to_pylist()
    key_index = vectors._KeyIndex(indexed_keys)
    assert key_index.of(query_keys).tolist() == expected
    monkeypatch.setattr(vectors, "pd", None)
    monkeypatch.setattr(vectors, "pc", None)
    assert key_index.of(query_keys[1:]).tolist() == expected[1:]
    assert key_index.of(query_keys[:0]).tolist() == []
