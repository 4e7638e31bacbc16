"""Expressions for parsing the log's delimited text columns."""

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tag is a sequence of two or more Unicode letters, numbers or underscores.
TAG_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Byte translation table that lowercases ASCII letters and maps ASCII separators to spaces.
_ASCII_NORMALIZATION_TABLE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)).lower())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN]"


def tag_tokens(tags: Column) -> Column:
    """Extract distinct lowercase tags, regardless of delimiter. Null gives an empty array."""
    lowercased = lower(coalesce(tags, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(TAG_PATTERN), 0))


def batched_tag_tokens(tags: Column) -> Column:
    """Extract the same tags as `tag_tokens` using a vectorized Arrow UDF.

    Letters are classified by Arrow's Unicode tables, which may be newer than Java's.
    """
    return arrow_udf(_split_tags, "array<string>")(coalesce(tags, lit("")))


def category_prefix(code: Column, separator: str = "_") -> Column:
    """Return the top level of a hierarchical code, i.e. the text before the first separator."""
    return substring_index(code, separator, 1)


def _split_tags(tag_lists: pa.Array) -> pa.Array:
    token_lists = pc.ascii_split_whitespace(_normalize_tag_lists(tag_lists))
    tags = token_lists.flatten()
    row_indices = token_lists.value_parent_indices().to_numpy()
    tag_ids = tags.dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(row_indices << 32 | tag_ids, return_index=True)
    keep_mask = np.zeros(len(tags), bool)
    keep_mask[first_indices] = pc.utf8_length(tags).to_numpy()[first_indices] >= 2
    offsets = row_indices[keep_mask].searchsorted(np.arange(len(tag_lists) + 1))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), tags.filter(keep_mask)
    )


def _normalize_tag_lists(tag_lists: pa.Array) -> pa.Array:
    """Lowercase tag lists and replace separators with spaces. ASCII needs only a byte lookup."""
    is_non_ascii = pc.invert(pc.string_is_ascii(tag_lists))
    encoded = (
        tag_lists.filter(is_non_ascii)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    lowercased = pa.array(
        [text.decode(errors="replace").lower() for text in encoded], tag_lists.type
    )
    normalized = pc.replace_substring_regex(
        lowercased, _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    tag_lists = pc.replace_with_mask(tag_lists, is_non_ascii, normalized)
    validity, offsets, data = tag_lists.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_ASCII_NORMALIZATION_TABLE)),
    ]
    return pa.Array.from_buffers(
        tag_lists.type, len(tag_lists), buffers, offset=tag_lists.offset
    )
