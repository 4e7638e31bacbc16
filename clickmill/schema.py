"""Input table schemas, source identifiers and sentinel values."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Values of the `src` column in the combined training and scoring log.
TRAINING = 0
SCORING = 1

# Sentinel values for nulls and for the label of an unlabelled row.
MISSING = -1
UNLABELLED = -1

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT, _FLAG = StringType(), BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCORING_SCHEMA = _build_schema(
    instance_id=_LONG,
    time=_LONG,
    city=_LONG,
    province=_LONG,
    user_tags=_TEXT,
    carrier=_LONG,
    devtype=_LONG,
    make=_TEXT,
    model=_TEXT,
    nnt=_LONG,
    os=_LONG,
    osv=_TEXT,
    os_name=_TEXT,
    adid=_LONG,
    advert_id=_LONG,
    orderid=_LONG,
    advert_industry_inner=_TEXT,
    campaign_id=_LONG,
    creative_id=_LONG,
    creative_tp_dnf=_LONG,
    app_cate_id=_LONG,
    f_channel=_TEXT,
    app_id=_LONG,
    inner_slot_id=_TEXT,
    creative_type=_LONG,
    creative_width=_LONG,
    creative_height=_LONG,
    creative_is_jump=_FLAG,
    creative_is_download=_FLAG,
    creative_is_js=_FLAG,
    creative_is_voicead=_FLAG,
    creative_has_deeplink=_FLAG,
    app_paid=_FLAG,
    advert_name=_TEXT,
)
IMPRESSION_SCHEMA = StructType([*SCORING_SCHEMA, StructField("click", _INT)])
LOG_LINE_SCHEMA = _build_schema(file_id=_LONG, line_no=_LONG, raw_line=_TEXT)
PREDICTION_SCHEMA = _build_schema(
    instance_id=_LONG, run_id=_LONG, fold=_INT, prob=_DOUBLE
)
SUBMISSION_SCHEMA = _build_schema(instance_id=_LONG, predicted_score=_DOUBLE)
MODEL_RUN_SCHEMA = _build_schema(
    run_id=_LONG, run_name=_TEXT, learner=_TEXT, n_folds=_INT, weight=_DOUBLE
)
TREE_NODE_SCHEMA = _build_schema(
    model_id=_LONG,
    tree_no=_INT,
    node_no=_LONG,
    feature=_TEXT,
    threshold=_DOUBLE,
    leaf_value=_DOUBLE,
)

TABLE_SCHEMAS = {
    "train_impressions": IMPRESSION_SCHEMA,
    "score_impressions": SCORING_SCHEMA,
    "log_lines": LOG_LINE_SCHEMA,
    "fold_probs": PREDICTION_SCHEMA,
    "validation_probs": PREDICTION_SCHEMA,
    "model_runs": MODEL_RUN_SCHEMA,
    "tree_nodes": TREE_NODE_SCHEMA,
}

FLAG_COLUMNS = tuple(field.name for field in SCORING_SCHEMA if field.dataType == _FLAG)
TEXT_COLUMNS = tuple(field.name for field in SCORING_SCHEMA if field.dataType == _TEXT)
INTEGER_COLUMNS = tuple(
    field.name for field in IMPRESSION_SCHEMA if field.dataType in (_LONG, _INT)
)
