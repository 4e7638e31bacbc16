"""Parse tab-separated log lines using the header of their source file.

Column order and selection vary between deliveries, which Spark's CSV reader cannot handle, and
invalid lines must be reported with the offending column. Each header therefore becomes a small
lookup entry keyed by file, and lines are validated map-side, without being shuffled by file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    concat,
    count_if,
    expr,
    get,
    left,
    length,
    lit,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from clickmill.operators.lookup import build_lookup, join_lookups
from clickmill.schema import (
    FLAG_COLUMNS,
    IMPRESSION_SCHEMA,
    INTEGER_COLUMNS,
    TEXT_COLUMNS,
)

HEADER_LINE = 1

# Strings that represent a missing value in deliveries.
NULL_MARKERS = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan")

# Exporters write integers as floats (e.g. 7.0) when the column contains nulls.
LENIENT_INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"

_TYPE_CHECKED_COLUMNS = INTEGER_COLUMNS + FLAG_COLUMNS
_FIELD_TYPES = ("null", "integer", "decimal", "boolean", "text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate every non-empty data line against the declared schema.

    Valid lines get the typed impression columns and a null `reason`. Invalid lines keep their
    `raw_line`, and get the first applicable `reason` and the offending `column_name`, if any.
    """
    # Process fields as one array per type. One expression per column would generate a method
    # that is too large for the JVM to compile.
    column_groups = {
        "integers": INTEGER_COLUMNS,
        "flags": FLAG_COLUMNS,
        "texts": TEXT_COLUMNS,
    }
    parsers = {
        "integers": _parse_integer,
        "flags": _parse_flag,
        "texts": _nullify_missing,
    }
    layouts_df = _header_lines(lines).select(
        "file_id",
        size("fields").alias("n_fields"),
        *(
            _header_positions(columns).alias(f"{group}_at")
            for group, columns in column_groups.items()
        ),
    )
    parsed_df = join_lookups(
        _data_lines(lines), build_lookup(layouts_df, ["file_id"])
    ).withColumns(
        {
            group: transform(_fields_at(f"{group}_at"), parsers[group])
            for group in column_groups
        }
    )
    validated_df = parsed_df.withColumn(
        "malformed_at", _first_malformed_position()
    ).withColumn("fault", _first_validation_error())
    value_exprs = {
        name: f"IF(fault IS NULL, {group}[{idx}], NULL)"
        for group, columns in column_groups.items()
        for idx, name in enumerate(columns)
    }
    return validated_df.selectExpr(
        *(name for name in lines.columns if name != "raw_line"),
        *(
            f"CAST({value_exprs[field.name]} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in IMPRESSION_SCHEMA
        ),
        "fault.reason",
        "fault.column_name",
        "IF(fault IS NULL, NULL, raw_line) AS raw_line",
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count values by type for each column of each file, and infer the narrowest common type."""
    header_lookup = build_lookup(
        _header_lines(lines).selectExpr(
            "file_id", "line AS header", "size(fields) AS n_fields"
        ),
        ["file_id"],
    )
    field = col("field")
    field_type = (
        when(field.isin(*NULL_MARKERS), "null")
        .when(
            field.rlike(INTEGER_PATTERN) & field.try_cast("long").isNotNull(), "integer"
        )
        .when(field.rlike(DECIMAL_PATTERN), "decimal")
        .when(field.rlike(BOOLEAN_PATTERN), "boolean")
        .otherwise("text")
    )
    type_counts_df = (
        join_lookups(_data_lines(lines), header_lookup)
        .filter((size("fields") == col("n_fields")) & (col("line") != col("header")))
        .select("file_id", posexplode_outer("fields").alias("place", "field"))
        .withColumn("kind", field_type)
        .groupBy("file_id", "place")
        .agg(
            *(count_if(col("kind") == name).alias(f"n_{name}") for name in _FIELD_TYPES)
        )
    )
    inferred_type = expr(
        """CASE WHEN n_integer + n_decimal + n_boolean + n_text = 0 THEN 'empty'
                WHEN n_decimal + n_boolean + n_text = 0 THEN 'bigint'
                WHEN n_boolean + n_text = 0 THEN 'double'
                WHEN n_integer + n_decimal + n_text = 0 THEN 'boolean'
                ELSE 'string' END"""
    )
    count_cols = [f"n_{name}" for name in _FIELD_TYPES]
    header_fields = posexplode(split("header", "\t")).alias("place", "column_name")
    return (
        header_lookup.entries.select("file_id", header_fields)
        .join(type_counts_df, ["file_id", "place"], "left")
        .fillna(0, count_cols)
        .select(
            "file_id",
            (col("place") + 1).alias("position"),
            "column_name",
            *count_cols,
            inferred_type.alias("inferred_type"),
        )
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    """Add `line`, with one trailing carriage return stripped, and its tab-separated `fields`."""
    raw_line = col("raw_line")
    line = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return lines.withColumn("line", line).withColumn("fields", split("line", "\t"))


def _header_lines(lines: DataFrame) -> DataFrame:
    return _split_fields(lines.filter(col("line_no") == HEADER_LINE))


def _data_lines(lines: DataFrame) -> DataFrame:
    is_empty = col("raw_line").isin("", "\r")
    return _split_fields(lines.filter((col("line_no") != HEADER_LINE) & ~is_empty))


def _header_positions(columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column's first occurrence in a header, or -1 if absent."""
    return transform(lit(list(columns)), lambda name: _index(col("fields"), name))


def _index(values: Column, value: Column) -> Column:
    return array_position(values, value).cast("int") - 1


def _fields_at(positions_col: str) -> Column:
    return transform(positions_col, lambda position: get("fields", position))


def _nullify_missing(field: Column) -> Column:
    return when(~field.isin(*NULL_MARKERS), field)


def _parse_integer(field: Column) -> Column:
    return when(
        field.rlike(LENIENT_INTEGER_PATTERN),
        substring_index(field, ".", 1).try_cast("long"),
    )


def _parse_flag(field: Column) -> Column:
    return when(field.rlike(BOOLEAN_PATTERN), field.try_cast("boolean"))


def _first_malformed_position() -> Column:
    """Return the position of the leftmost non-missing integer or flag that failed to parse."""

    def position_if_malformed(position: Column, value: Column) -> Column:
        return when(
            value.isNull() & _nullify_missing(get("fields", position)).isNotNull(),
            position,
        )

    parsed_values = concat("integers", col("flags").cast("array<bigint>"))
    return array_min(
        zip_with(
            concat("integers_at", "flags_at"), parsed_values, position_if_malformed
        )
    )


def _first_validation_error() -> Column:
    def build_error(reason: str, column: Column | str | None = None) -> Column:
        column_name = lit(column).cast("string")
        return struct(lit(reason).alias("reason"), column_name.alias("column_name"))

    def get_integer(name: str) -> Column:
        return col("integers")[INTEGER_COLUMNS.index(name)]

    malformed_idx = _index(concat("integers_at", "flags_at"), col("malformed_at"))
    malformed_column = get(lit(list(_TYPE_CHECKED_COLUMNS)), malformed_idx)
    return (
        when(col("n_fields").isNull(), build_error("no_header"))
        .when(size("fields") != col("n_fields"), build_error("field_count"))
        .when(
            col("malformed_at").isNotNull(), build_error("bad_type", malformed_column)
        )
        .when(
            get_integer("instance_id").isNull(),
            build_error("missing_value", "instance_id"),
        )
        .when(get_integer("time").isNull(), build_error("missing_value", "time"))
        .when(~get_integer("click").isin(0, 1), build_error("bad_click", "click"))
    )
