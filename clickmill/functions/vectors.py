"""Project sparse rows onto a bounded list of features without a shuffle.

Spark map lookups are linear scans, which is too slow for thousands of features. Entries are
therefore selected in Arrow UDFs, using a hash table of the feature list.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, sequence, struct, unwrap_udt

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPARSE_VECTOR_TYPE = 0
_MISSING_INDEX = -1

# Arrow rebuilds its hash table for every batch, so it is only faster for lists up to this length.
_SHORT_LIST_THRESHOLD = 20_000


class _KeyIndex:
    """Maps keys to list indices. A long list is hashed once per task and reused across batches."""

    def __init__(self, known_keys: pa.Array) -> None:
        self.known = known_keys
        self._index = self._firsts = None

    def of(self, keys: pa.Array) -> np.ndarray:
        """Return the index of each key's first occurrence in the list, or `_MISSING_INDEX`."""
        if len(self.known) <= _SHORT_LIST_THRESHOLD or self.known.null_count:
            return (
                pc.index_in(keys, value_set=self.known)
                .fill_null(_MISSING_INDEX)
                .to_numpy()
            )
        if self._index is None:
            index = pd.Index(self.known.to_numpy(zero_copy_only=False))
            first_indices = np.flatnonzero(~index.duplicated())
            self._index, self._firsts = index[first_indices], np.append(
                first_indices, _MISSING_INDEX
            )
        encoded = keys.dictionary_encode()
        indexer = self._index.get_indexer(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        indices = np.append(self._firsts[indexer], _MISSING_INDEX).astype(np.int32)
        return indices[encoded.indices.fill_null(_MISSING_INDEX).to_numpy()]


def select_sparse_entries(
    keys: Column, cells: Column, selected_keys: pa.Array, kind: str = "double"
) -> Column:
    """Return each row's non-zero entries for `selected_keys` as a struct of `slots` and `cells`.

    `keys` and `cells` are arrays; `cells` holds the values and has element type `kind`. Trailing
    keys without a value default to 1. `slots` holds indices into `selected_keys`, sorted ascending.
    """
    key_index = _KeyIndex(selected_keys)

    @arrow_udf(f"struct<slots: array<int>, cells: array<{kind}>>")
    def select_entries_udf(row_keys: pa.Array, row_values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _select_entries(row_keys, row_values, key_index), ["slots", "cells"]
        )

    return select_entries_udf(keys, cells)


def select_sparse_vector(
    keys: Column, cells: Column, selected_keys: pa.Array
) -> Column:
    """Return the selected entries as a sparse vector of size at least 1, as MLlib requires."""
    key_index = _KeyIndex(selected_keys)

    @arrow_udf(VectorUDT())
    def select_vector_udf(row_keys: pa.Array, row_values: pa.Array) -> pa.Array:
        vector_type = pa.array(np.full(len(row_keys), _SPARSE_VECTOR_TYPE, np.int8))
        size = pa.array(np.full(len(row_keys), max(len(selected_keys), 1), np.int32))
        fields = [vector_type, size, *_select_entries(row_keys, row_values, key_index)]
        return pa.StructArray.from_arrays(fields, ["type", "size", "indices", "values"])

    return select_vector_udf(keys, cells.cast("array<double>"))


def translate(keys: Column, entries: DataFrame) -> Column:
    """Look up each row's keys and return a struct of `found` values and `unknown` keys.

    `entries` is a lookup table with a key and a value column, and must be small enough to
    broadcast. Keys that map to null are omitted from both arrays.
    """
    key_type, value_type = (kind for _, kind in entries.dtypes)
    known_keys, values = (
        column.combine_chunks() for column in entries.toArrow().columns
    )
    key_index = _KeyIndex(known_keys)

    @arrow_udf(f"struct<found: array<{value_type}>, unknown: array<{key_type}>>")
    def lookup_udf(row_keys: pa.Array) -> pa.Array:
        flat_keys = row_keys.flatten()
        raw_indices = key_index.of(flat_keys)
        indices = pa.array(raw_indices, mask=raw_indices == _MISSING_INDEX)
        mapped_values = values.take(indices)
        row_offsets = np.append(
            0, row_keys.value_lengths().fill_null(0).to_numpy().cumsum()
        )

        def filter_to_lists(elements: pa.Array, mask: pa.Array) -> pa.Array:
            cumulative_counts = np.append(
                0, mask.to_numpy(zero_copy_only=False).cumsum()
            )
            offsets = pa.array(cumulative_counts[row_offsets], pa.int32())
            return pa.ListArray.from_arrays(offsets, elements.filter(mask))

        fields = [
            filter_to_lists(mapped_values, mapped_values.is_valid()),
            filter_to_lists(flat_keys, indices.is_null()),
        ]
        return pa.StructArray.from_arrays(fields, ["found", "unknown"])

    return lookup_udf(keys)


def as_sparse(vectors: Column) -> Column:
    """Convert a sparse or dense MLlib vector to a struct of `size`, `indices` and `values`."""
    fields = unwrap_udt(vectors)
    size = coalesce(fields["size"], F.size(fields["values"]))
    indices = coalesce(fields["indices"], sequence(lit(0), size - 1))
    return struct(
        size.alias("size"), indices.alias("indices"), fields["values"].alias("values")
    )


def _select_entries(
    keys: pa.ListArray, cells: pa.ListArray, key_index: _KeyIndex
) -> list[pa.ListArray]:
    indices = key_index.of(keys.flatten())
    explicit_values = cells.flatten().to_numpy()
    n_keys, n_explicit = (
        list_array.value_lengths().to_numpy() for list_array in (keys, cells)
    )
    n_implicit = n_keys - n_explicit
    values = np.ones(len(indices), explicit_values.dtype)
    values[
        np.arange(len(explicit_values))
        + (n_implicit.cumsum() - n_implicit).repeat(n_explicit)
    ] = explicit_values
    selected = np.flatnonzero((indices != _MISSING_INDEX) & (values != 0))
    row_offsets = selected.searchsorted(np.append(0, n_keys.cumsum()))
    row_indices = np.arange(len(keys)).repeat(np.diff(row_offsets))
    selected = selected[
        np.argsort(
            row_indices * len(key_index.known) + indices[selected], kind="stable"
        )
    ]
    offsets = pa.array(row_offsets, pa.int32())
    return [
        pa.ListArray.from_arrays(offsets, pa.array(field[selected]))
        for field in (indices, values)
    ]
