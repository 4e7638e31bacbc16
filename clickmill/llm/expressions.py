"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    regexp_extract_all,
    size,
    split,
    to_json,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class ExpressionBuilder:
    """Builds a row-wise computation that evaluates each intermediate value only once.

    The optimizer may inline a column's expression into a lambda or filter, which could tokenize a
    text again for each of its words. Passing the value through a generator prevents inlining.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._names: list[str] = []

    def bind(self, value: Column) -> Column:
        """Store `value` in a uniquely named temporary column and return that column."""
        name = unique_column_name(self._rows, "step")
        self._rows = self._rows.withColumn(name, explode(array(value)))
        self._names.append(name)
        return col(name)

    def finish(self, **columns: Column) -> DataFrame:
        """Return the input DataFrame with `columns` added and the temporary columns dropped."""
        return self._rows.withColumns(columns).drop(*self._names)


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns for use as a deterministic tie-breaker."""
    columns = [
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in rows.dtypes
    ]
    return xxhash64(
        *(to_json(column) if "map<" in dtype else column for column, dtype in columns)
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of words in the text, or 0 if it is null."""
    return size(split_words(text)).cast("bigint")


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant bigint array. Unlike `lit`, this avoids adding a plan node per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def bisect_left_column(sorted_array: Column, value: Column, length: int) -> Column:
    """Count the elements less than `value` in a sorted array of size `length` by binary search."""
    strides = lit([2**power for power in reversed(range(max(length, 1).bit_length()))])

    def advance(position: Column, stride: Column) -> Column:
        next_position = position + stride
        return when(
            get(sorted_array, next_position - 1) < value, next_position
        ).otherwise(position)

    return aggregate(strides, lit(0), advance)
