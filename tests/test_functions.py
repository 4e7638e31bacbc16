"""Tests for column functions against hand-computed expected values."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import array, col, day, dayofmonth

from clickmill.functions import clock, numeric, probability, text, vectors
from tests.helpers import evaluate_expression


@pytest.mark.parametrize(
    "zone, expected", [("UTC", [31, 16]), ("Asia/Shanghai", [1, 0])]
)
def test_day_and_hour_respect_time_zone(spark, zone, expected):
    seconds = clock.to_local_seconds(col("time"), zone)
    parts = array(dayofmonth(clock.log_date(seconds)), clock.hour_of_day(seconds))
    assert evaluate_expression(spark, parts, "time bigint", (1706716800,)) == [expected]


@pytest.mark.parametrize("zone, offset", [("UTC", 0), ("Etc/GMT-8", 8 * 3600)])
def test_day_and_hour_support_full_int64_range(spark, zone, offset):
    times = [1706400000000000, 1706400000000000000, 2**63 - 1, -(2**63), 1706400000000]
    seconds = clock.to_local_seconds(col("time"), zone)
    parts = array(dayofmonth(clock.log_date(seconds)), clock.hour_of_day(seconds))
    days_and_seconds = (divmod(time + offset, 86400) for time in times)
    assert evaluate_expression(spark, parts, "time bigint", *zip(times)) == [
        [(date(1970, 1, 1) + timedelta(days % 146_097)).day, second_of_day // 3600]
        for days, second_of_day in days_and_seconds
    ]
    assert all(
        evaluate_expression(
            spark, clock.log_date(col("time")).isNotNull(), "time long", *zip(times)
        )
    )


def test_times_before_1970_round_down(spark):
    time = col("time")
    parts = array(
        day(clock.log_date(time)), clock.hour_of_day(time), clock.hour_start(time)
    )
    assert evaluate_expression(spark, parts, "time bigint", (-1,)) == [[31, 23, -3600]]


def test_periods_continue_across_month_boundary(spark):
    periods = evaluate_expression(
        spark, clock.unwrap_day_of_month(col("d")), "d int", *zip([27, 31, 1, 3, 26])
    )
    assert periods == [27, 31, 32, 34, 57]


def test_appearance_sort_key_orders_by_source_time_and_id(spark):
    ids = (-(2**63), -1, 0, 2**63 - 2, 2**63 - 1)
    rows = [
        (src, time, id_) for src in (0, 1) for time in (-5, 0, 1, 2**40) for id_ in ids
    ]
    sort_key = clock.appearance_sort_key(col("src"), col("time"), col("id"))
    actual = evaluate_expression(
        spark, sort_key, "src int, time bigint, id bigint", *rows
    )
    assert actual == sorted(set(actual))


def test_category_prefix(spark):
    codes = zip(["a_b_c", "ab", "_b"])
    assert evaluate_expression(
        spark, text.category_prefix(col("c")), "c string", *codes
    ) == ["a", "ab", ""]


def test_tag_tokens_are_distinct_lowercase_words(spark):
    rows = zip(["AG_1,ag_1,x,3004,,a-bc,标签", "-1", None])
    tokens = evaluate_expression(
        spark, text.tag_tokens(col("tags")), "tags string", *rows
    )
    assert tokens == [["ag_1", "3004", "bc", "标签"], [], []]


def test_rate_rounding_matches_numpy(spark):
    fractions = [(n, d) for d in (64, 320, 1600, 3) for n in range(-3, d + 1)]
    rate = numeric.rounded_rate(col("n"), col("d"))
    *rates, zero_denominator_rate = evaluate_expression(
        spark, rate, "n bigint, d bigint", *fractions, (0, 0)
    )
    assert rates == [np.round(n / d, 5) for n, d in fractions]
    assert zero_denominator_rate == 0


def test_minmax_bucket_divides_before_multiplying(spark):
    bucket = numeric.minmax_bucket(col("n"), col("low"), col("high"))
    rows = [(n, 1, 101) for n in (1, 30, 58, 101)] + [(4, 4, 4)]
    assert evaluate_expression(spark, bucket, "n int, low int, high int", *rows) == [
        0,
        28,
        56,
        100,
        0,
    ]


def test_invalid_probabilities_become_null(spark):
    probs = zip([0.0, 1.0, -0.1, 1.1, float("nan"), None])
    actual = evaluate_expression(
        spark, probability.valid_probability(col("p")), "p double", *probs
    )
    assert actual == [0.0, 1.0, None, None, None, None]


def test_log_loss_skips_missing_probabilities(spark):
    loss = probability.log_loss(col("click"), col("p"))
    rows = [(0, 0.1), (1, 0.5), (1, 0.8), (1, None)]
    assert evaluate_expression(
        spark, loss, "click int, p double", *rows
    ) == pytest.approx([0.3405504])


def test_mean_and_logit_blends(spark):
    blends = array(probability.mean_blend(col("p")), probability.logit_blend(col("p")))
    rows = zip([[0.1, 0.5, 0.8], [0.0, 1.0], [0.1, 0.1, 0.1], []])
    typical, extreme, equal, empty = evaluate_expression(
        spark, blends, "p array<double>", *rows
    )
    assert typical == pytest.approx([0.466667, 0.432831], abs=1e-6)
    assert extreme == pytest.approx([0.5, 0.5], abs=1e-3)
    assert equal[0] == 0.1
    assert empty == [None, None]


def test_selected_sparse_entries_are_reindexed_sorted_and_nonzero(spark):
    schema = "keys array<string>, cells array<bigint>"
    rows = [(["a", "b", "c", "d"], [2**62 + 1, 0, -3, 9]), ([], []), (["d"], [1])]
    args = col("keys"), col("cells"), pa.array(["c", "b", "a"])
    entries = evaluate_expression(
        spark, vectors.select_sparse_entries(*args, "bigint"), schema, *rows
    )
    assert list(map(tuple, entries)) == [([0, 2], [-3, 2**62 + 1]), ([], []), ([], [])]
    sparse_vectors = evaluate_expression(
        spark, vectors.select_sparse_vector(*args), schema, *rows
    )
    assert sparse_vectors[:2] == [
        SparseVector(3, {0: -3, 2: 2.0**62}),
        SparseVector(3, {}),
    ]
