"""Queries over `log_lines`, the lines of the raw tab-separated log files."""

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.encode import code_names, encode_first_seen
from clickmill.operators.merges import upsert_labelled_lines, init_labelled_log
from clickmill.operators.numbering import add_row_numbers
from clickmill.operators.parsing import NULL_MARKERS, infer_column_types
from clickmill.operators.prepare import fill_missing, assign_source_by_click
from clickmill.presets import RAW_CATEGORIES
from clickmill.queries import sql_parts as sql
from clickmill.queries.inputs import split_at_midpoint
from clickmill.schema import (
    FLAG_COLUMNS,
    IMPRESSION_SCHEMA,
    INTEGER_COLUMNS,
    TEXT_COLUMNS,
)
from clickmill.session import scratch_folder
from clickmill.sources.loaded_log import LoadedLog
from clickmill.sources.tables import read_table
from clickmill.sources.versions import VersionedTable

_LINES_CTE = f"""
lines AS (
  SELECT *, string_split(line, chr(9)) AS fields
  FROM (SELECT *, regexp_replace(raw_line, chr(13) || '$', '') AS line
        FROM log_lines)),
headers AS (SELECT file_id, line AS header, fields AS names FROM lines WHERE line_no = 1),
data_lines AS (
  SELECT * FROM lines LEFT JOIN headers USING (file_id) WHERE line_no <> 1 AND line <> ''),
cells AS (
  SELECT file_id, line_no, line = header AS repeats_header, place, names[place] AS name,
         list_position(names, names[place]) = place AS first_of_name,
         CASE WHEN fields[place] NOT IN {NULL_MARKERS} THEN fields[place] END AS field
  FROM (SELECT *, generate_subscripts(names, 1) AS place FROM data_lines
        WHERE len(fields) = len(names)))"""

_PIVOTED = sql.render_each(
    "max({1}) FILTER (name = '{0}') AS {0}",
    [
        (
            name,
            (
                "field"
                if name in TEXT_COLUMNS
                else "flag" if name in FLAG_COLUMNS else "number"
            ),
        )
        for name in IMPRESSION_SCHEMA.names
    ],
)
VALIDATED_LINES_CTE = rf"""{_LINES_CTE},
typed_cells AS (
  SELECT *, CASE WHEN regexp_full_match(field, '-?[0-9]+(\.0)?')
                 THEN try_cast(regexp_extract(field, '-?[0-9]+') AS BIGINT) END AS number,
         CASE WHEN regexp_full_match(field, '[tT][rR][uU][eE]') THEN true
              WHEN regexp_full_match(field, '[fF][aA][lL][sS][eE]') THEN false END AS flag
  FROM cells WHERE first_of_name),
parsed AS (
  SELECT file_id, line_no, {_PIVOTED},
         arg_min(name, place) FILTER (field IS NOT NULL AND (
           name IN {INTEGER_COLUMNS} AND number IS NULL OR name IN {FLAG_COLUMNS} AND flag IS NULL
         )) AS malformed
  FROM typed_cells GROUP BY file_id, line_no),
judged AS (
  SELECT *, CASE WHEN header IS NULL THEN 'no_header'
                 WHEN len(fields) <> len(names) THEN 'field_count'
                 WHEN malformed IS NOT NULL THEN 'bad_type'
                 WHEN instance_id IS NULL OR time IS NULL THEN 'missing_value'
                 WHEN click NOT IN (0, 1) THEN 'bad_click' END AS reason
  FROM data_lines LEFT JOIN parsed USING (file_id, line_no)),
accepted AS (
  SELECT file_id, line_no, {", ".join(IMPRESSION_SCHEMA.names[:-1])},
         try_cast(click AS INT) AS click
  FROM judged WHERE reason IS NULL)"""


def load_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each file using its own header into one typed table, and quarantine invalid lines."""
    return _load_log(spark, folder).accepted()


ACCEPTED_LINES_SQL = f"WITH {VALIDATED_LINES_CTE} SELECT * FROM accepted"


def rejected_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined raw lines with their rejection reasons."""
    return _load_log(spark, folder).quarantined()


REJECTED_LINES_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_id, line_no, reason,
       CASE reason WHEN 'bad_type' THEN malformed WHEN 'bad_click' THEN 'click'
                   WHEN 'missing_value' THEN if(instance_id IS NULL, 'instance_id', 'time')
       END AS column_name, raw_line
FROM judged WHERE reason IS NOT NULL
"""


def infer_log_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each file's column types from all of its lines, to detect schema drift."""
    return infer_column_types(read_table(spark, folder, "log_lines", spread=True))


INFERRED_SCHEMA_SQL = rf"""
WITH {_LINES_CTE},
kinds AS (
  SELECT file_id, place,
         CASE WHEN field IS NULL THEN 'null'
              WHEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
                THEN 'integer'
              WHEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?') THEN 'decimal'
              WHEN regexp_full_match(field, '[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]') THEN 'boolean'
              ELSE 'text' END AS kind
  FROM cells WHERE NOT repeats_header)
SELECT file_id, place::INT AS position, column_name,
       count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'boolean') AS n_boolean, count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN count(*) FILTER (kind <> 'null') = 0 THEN 'empty'
            WHEN bool_and(kind IN ('null', 'integer')) THEN 'bigint'
            WHEN bool_and(kind IN ('null', 'integer', 'decimal')) THEN 'double'
            WHEN bool_and(kind IN ('null', 'boolean')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM (SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
      FROM headers)
LEFT JOIN kinds USING (file_id, place) GROUP BY file_id, place, column_name
"""


def upsert_labelled_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store the training log, then upsert new and corrected impressions in two batches."""
    table = VersionedTable(spark, scratch_folder(spark, "labelled-log"))
    init_labelled_log(table, read_table(spark, folder, "train_impressions"))
    for batch in split_at_midpoint(_load_log(spark, folder).accepted(), "file_id"):
        upsert_labelled_lines(table, batch)
    return table.read()


MERGED_LOG_SQL = f"""
WITH {VALIDATED_LINES_CTE},
winners AS (
  SELECT * FROM accepted WHERE click IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT DISTINCT *, NULL::BIGINT AS file_id, NULL::BIGINT AS line_no, 'kept' AS action
FROM train_impressions ANTI JOIN winners USING (instance_id)
UNION ALL BY NAME
SELECT *, if(instance_id IN (SELECT instance_id FROM train_impressions), 'replaced', 'inserted')
          AS action
FROM winners
"""


def file_order_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode categories in order of first appearance in the files, labelled lines first.

    The encoded rows are written sorted by `position` to preserve that order, then read back.
    """
    lines = assign_source_by_click(_load_log(spark, folder).accepted())
    line_key = ["file_id", "line_no"]
    filled = fill_missing(
        lines.select("src", *line_key, "instance_id", *RAW_CATEGORIES)
    )
    numbered = add_row_numbers(
        filled, "position", ["src", *line_key], start=1, kind="long"
    )
    encoded = encode_first_seen(numbered, RAW_CATEGORIES, numbered["position"]).select(
        *line_key, "position", "instance_id", *code_names(RAW_CATEGORIES)
    )
    table = VersionedTable(spark, scratch_folder(spark, "coded-lines"))
    table.replace(encoded.orderBy("position"))
    return table.read()


_FIRST_POSITIONS = sql.render_each(
    "min(position) OVER (PARTITION BY coalesce({0}::VARCHAR, '-1')) AS first_{0}",
    RAW_CATEGORIES,
)
FILE_ORDER_CODES_SQL = f"""
WITH {VALIDATED_LINES_CTE},
placed AS (
  SELECT *, row_number() OVER (ORDER BY click IS NULL, file_id, line_no) AS position FROM accepted)
SELECT file_id, line_no, position, instance_id,
       {sql.render_each("(dense_rank() OVER (ORDER BY first_{0}) - 1)::INT AS {0}_code", RAW_CATEGORIES)}
FROM (SELECT *, {_FIRST_POSITIONS} FROM placed)
"""


def _load_log(spark: SparkSession, folder: str) -> LoadedLog:
    loaded_log = LoadedLog(spark, scratch_folder(spark, "loaded-log"))
    loaded_log.load(read_table(spark, folder, "log_lines", spread=True))
    return loaded_log
