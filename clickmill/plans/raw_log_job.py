"""Resumable, multi-stage job that turns raw log lines into a submission in input order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.numbering import add_row_numbers
from clickmill.operators.prepare import split_by_label, assign_source_by_click
from clickmill.operators.sparse import ROW_COLUMNS
from clickmill.plans.final_job import FinalSettings, run_final
from clickmill.plans.selection_job import obtain_features, run_selection
from clickmill.sources.feature_store import describe_inputs
from clickmill.sources.loaded_log import LoadedLog

INPUT_ORDER = ("file_id", "line_no")


def run_from_lines(
    spark: SparkSession,
    read_lines: Callable[[], DataFrame],
    output_dir: str,
    settings: FinalSettings,
    refresh: bool = False,
    *,
    location: str,
) -> DataFrame:
    """Validate the lines, run the selection and final jobs, and predict every valid line.

    Lines with a click label are used for training; the rest are scored and assigned their
    `position` in the submission. `read_lines` reads from `location` and is called only if no
    previous run has loaded the same files, or if `refresh` is set.
    """
    loaded_log = LoadedLog(spark, f"{output_dir}/loaded")

    def read_log() -> DataFrame:
        input_metadata = describe_inputs(spark, [location])
        if refresh or not loaded_log.came_from(input_metadata):
            loaded_log.load(read_lines(), input_metadata)
        return assign_source_by_click(loaded_log.accepted())

    passthrough_columns = (*ROW_COLUMNS, *INPUT_ORDER)
    features = obtain_features(
        spark,
        read_log,
        output_dir,
        settings.selection,
        refresh,
        passthrough_columns,
        locations=[location],
    )
    run_selection(features, output_dir, settings.selection)
    labelled_df, scored_df = split_by_label(
        run_final(features, output_dir, settings, order_by=INPUT_ORDER)
    )
    numbered_df = add_row_numbers(
        scored_df, "position", INPUT_ORDER, start=1, kind="long"
    )
    return labelled_df.unionByName(numbered_df, allowMissingColumns=True)
