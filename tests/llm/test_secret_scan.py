"""Tests for guess cost estimation and secret span detection. All credentials are synthetic."""

import random
import re

import pytest

from clickmill.llm.guessing import GuessEstimator

ASSIGNMENT_REGEX = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = (
    ("assign", ASSIGNMENT_REGEX, 8),
    ("access", "()(AKIA[A-Z0-9]+)", 16),
    ("hex", "()([0-9a-f]+)", 32),
)


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd1987", ["word", "date"]),
        ("dragon24.12.2003", ["word", "date"]),
        ("k9k9k9k9qwertyui", ["repeat", "walk"]),
        ("1qazXSW@", ["walk"]),
        ("q7Z", ["brute force"] * 3),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, kinds):
    assert [part.kind for part in GuessEstimator().cheapest_parts(value)] == kinds


def test_guess_cost_is_minimum_over_all_segmentations():
    estimator = GuessEstimator()
    rng = random.Random(10)

    def compute_min_bits(value, start):
        if start == len(value):
            return 0
        return min(
            part.bits + compute_min_bits(value, part.end)
            for part in estimator.parts_from(value, start)
        )

    for _ in range(150):
        value = "".join(
            rng.choices(["pass", "word", "asd", "2019", "aa", "é", "!", "1"], k=4)
        )
        assert estimator.bits(value) == pytest.approx(compute_min_bits(value, 0))
