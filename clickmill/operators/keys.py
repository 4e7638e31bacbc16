"""Statistics of many keys in one pass, and their way back onto the rows.

A *key table* holds the values of any number of keys in one long layout. `key_name` says which
key a row is about. The value stands in `number` or in `text`, according to its type, so sorting
by both puts numbers in numeric order and text in code point order. A key of two columns has its
second value in `number_2` or `text_2`.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, when

from clickmill.operators.lookup import (
    REF_COUNT,
    Lookup,
    get_broadcast_budget,
    estimate_entry_bytes,
    join_lookups,
)
from clickmill.presets import RELATED_COLUMNS
from clickmill.session import checkpoint, materialize_parquet

# Column names, each a key by itself, or key names with the columns that make up each key.
Keys = Sequence[str] | Mapping[str, Sequence[str]]

VALUE_COLUMNS = ("number", "text")
SECOND_VALUE_COLUMNS = ("number_2", "text_2")
KEY_COLUMNS = ("key_name", *VALUE_COLUMNS)

_INTEGRAL_TYPES = ("boolean", "tinyint", "smallint", "int", "bigint")


def key_columns(table: DataFrame) -> list[str]:
    """The columns that identify a key's value in a key table."""
    return [
        name for name in (*KEY_COLUMNS, *SECOND_VALUE_COLUMNS) if name in table.columns
    ]


def value_as_text() -> Column:
    """The value of a one-column key, whatever its type."""
    return coalesce(col("text"), col("number").cast("string"))


def aggregate_keys(
    rows: DataFrame, keys: Keys, by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """A key table with `n_rows` and the `measures` for every value of every key.

    All keys share one scan and one shuffle, which is aggregated on the map side, so a hot value
    sends one row per task. Unlike with grouping sets, the grouping key stays narrow however many
    keys there are. `by` names further grouping columns. Streams are welcome.
    """
    places = _map_key_columns(rows, keys)
    layout = (
        VALUE_COLUMNS + SECOND_VALUE_COLUMNS
        if max(map(len, places.values())) > 1
        else VALUE_COLUMNS
    )
    # Unused places hold constants until the aggregate is done: nulls bypass its fastest hash map.
    fillers = {place: "0L" if place.startswith("number") else "''" for place in layout}
    structs = []
    for key_no, used in enumerate(places.values()):
        values = fillers | {
            place: _key_value_sql(place, column) for place, column in used.items()
        }
        fields = ", ".join(f"{value} AS _{place}" for place, value in values.items())
        structs.append(f"struct({key_no} AS _key_no, {fields})")
    measures = {"n_rows": count("*")} | measures
    totals = (
        rows.selectExpr("*", f"inline(array({', '.join(structs)}))")
        .groupBy("_key_no", *(f"_{place}" for place in layout), *by)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )

    def value_if_used(place: str) -> Column:
        users = [key_no for key_no, used in enumerate(places.values()) if place in used]
        return when(col("_key_no").isin(users), col(f"_{place}")).alias(place)

    key_name = get(lit(list(places)), col("_key_no")).alias("key_name")
    return totals.select(key_name, *map(value_if_used, layout), *by, *measures)


def total_keys(
    rows: DataFrame, keys: Keys, by: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Like `aggregate_keys`, for measures that add up, such as counts and sums.

    Where many keys lie within a few sets of `RELATED_COLUMNS`, each set's combinations are totalled
    first, and far fewer rows are fanned out to the keys. The sets change the cost, never a result.
    """
    columns = {
        name: set(used.values()) for name, used in _map_key_columns(rows, keys).items()
    }
    set_of = {
        name: set_no
        for set_no, related in enumerate(RELATED_COLUMNS)
        for name in columns
        if columns[name].issubset(related)
    }
    set_nos = sorted(set(set_of.values()))
    if rows.isStreaming or len(set_of) < max(len(columns), 3 * len(set_nos)):
        return aggregate_keys(rows, keys, by, **totals)
    totals = {"n_rows": count("*")} | totals
    parts, is_own = [], lit(False)
    for set_no in set_nos:
        names = [name for name in columns if set_of[name] == set_no]
        combinations = rows.groupBy(*sorted(set(by).union(*map(columns.get, names))))
        part = combinations.agg(*(total.alias(name) for name, total in totals.items()))
        parts.append(part.withColumn("_set_no", lit(set_no)))
        is_own |= (col("_set_no") == set_no) & col("key_name").isin(names)
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    sums = {name: F.sum(name) for name in totals}
    return (
        aggregate_keys(combined, keys, [*by, "_set_no"], **sums)
        .filter(is_own)
        .drop("_set_no")
    )


def build_key_lookups(
    rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    value: str,
    name: str = "{}",
    by: Sequence[str] = (),
) -> list[Lookup]:
    """Turn a key table into one lookup per key, which gives `value` under the key's `name`.

    If the table has `n_rows`, it must count the very `rows`, and so hold all their keys. Unless
    two of these have the same hash, which is checked, the hash alone then finds the right entry.
    Such entries are tiny, and all keys share one broadcast and one join. Others join by value.
    """
    places = _map_key_columns(rows, keys)
    names = ", ".join(f"'{key_name}'" for key_name in places)
    key = [*key_columns(table)[1:], *by]
    found = [column for column in table.columns if column in (value, "n_rows")]
    stored = checkpoint(
        table.selectExpr(
            f"array_position(array({names}), key_name) AS _key_no", *key, *found
        )
        .filter("_key_no > 0")
        .withColumn("_hash", expr(_key_hash("_key_no", key)))
    )
    demand = [f"n_rows AS {REF_COUNT}"] if "n_rows" in found else []
    by_hash = (
        bool(demand) and stored.groupBy("_hash").count().filter("count > 1").isEmpty()
    )
    if by_hash:
        hashed = stored.selectExpr("_hash", f"{value} AS _value", *demand)
        n_bytes = hashed.agg(F.sum(estimate_entry_bytes(hashed))).first()[0] or 0
    else:
        sizes = dict(
            stored.groupBy("_key_no").agg(F.sum(estimate_entry_bytes(stored))).collect()
        )
        if sum(sizes.values()) > get_broadcast_budget(table.sparkSession):
            # Each key will read its own part, and skips the others if they are sorted apart.
            stored = materialize_parquet(stored.sortWithinPartitions("_key_no"))

    def lookup_of(key_no: int, key_name: str) -> Lookup:
        on = {
            place: _key_value_sql(place, column)
            for place, column in places[key_name].items()
        }
        on |= dict(zip(by, by))
        names = {"_value": name.format(key_name)}
        if by_hash:
            is_whole = " AND ".join(f"{asked} IS NOT NULL" for asked in on.values())
            asked = f"IF({is_whole}, {_key_hash(key_no, on.values())}, NULL)"
            return Lookup(hashed, {"_hash": asked}, n_bytes, names)
        entries = stored.filter(f"_key_no = {key_no}").selectExpr(
            *on, f"{value} AS _value", *demand
        )
        return Lookup(entries, on, sizes.get(key_no, 0), names)

    return [
        lookup_of(key_no, key_name) for key_no, key_name in enumerate(places, start=1)
    ]


def join_key_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Keys,
    value: str,
    name: str = "{}",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add one column per key to `rows`: the table's `value` for the row's key, or null."""
    return join_lookups(rows, *build_key_lookups(rows, table, keys, value, name, by))


def _key_hash(key_no: int | str, values: Iterable[str]) -> str:
    """SQL for the hash of a key's values. Nulls add nothing, so unused places do not matter."""
    return f"(xxhash64({', '.join(values)}) ^ {key_no})"


def _map_key_columns(rows: DataFrame, keys: Keys) -> dict[str, dict[str, str]]:
    """For each key, which column of a key table holds which column of the rows."""
    types = dict(rows.dtypes)
    named = (
        keys if isinstance(keys, Mapping) else {column: (column,) for column in keys}
    )
    places = {}
    for key_name, columns in named.items():
        if not 1 <= len(columns) <= 2:
            raise ValueError(f"key {key_name} must have one or two columns")
        places[key_name] = {}
        for (number, text), column in zip(
            (VALUE_COLUMNS, SECOND_VALUE_COLUMNS), columns
        ):
            if types[column] not in ("string", *_INTEGRAL_TYPES):
                raise TypeError(
                    f"{column} is {types[column]}; keys are whole numbers or text"
                )
            places[key_name][text if types[column] == "string" else number] = column
    return places


def _key_value_sql(place: str, column: str) -> str:
    return (
        f"CAST(`{column}` AS BIGINT)" if place.startswith("number") else f"`{column}`"
    )
