"""Loss and blending expressions for click probabilities. Null inputs produce null results."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    exp,
    greatest,
    least,
    lit,
    log,
    size,
    transform,
    try_divide,
    when,
)

# Probabilities are clipped to [EPSILON, 1 - EPSILON] before taking logarithms.
EPSILON = 1e-15


def valid_probability(prob: Column) -> Column:
    """Return `prob` if in [0, 1], else null. NaN sorts above all numbers, so it becomes null."""
    return when(prob.between(0.0, 1.0), prob)


def clip_probability(prob: Column) -> Column:
    """Clip a probability to [EPSILON, 1 - EPSILON]."""
    return (
        when(prob < EPSILON, EPSILON)
        .when(prob > 1 - EPSILON, 1 - EPSILON)
        .otherwise(prob)
    )


def logit(prob: Column) -> Column:
    """Return the log-odds of the clipped probability."""
    clipped = clip_probability(prob)
    return log(clipped / (1 - clipped))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def outcome_probability(click: Column, prob: Column) -> Column:
    """Return the clipped predicted probability of the observed label."""
    clipped = clip_probability(prob)
    return when(click == 1, clipped).when(click == 0, 1 - clipped)


def log_loss(click: Column, prob: Column) -> Column:
    """Return an aggregate expression for mean binary cross-entropy, using natural logarithms."""
    return avg(-log(outcome_probability(click, prob)))


def mean_blend(probs: Column) -> Column:
    """Average an array of probabilities, clamped to their range to guard against rounding error."""
    return least(greatest(_array_mean(probs), array_min(probs)), array_max(probs))


def logit_blend(probs: Column) -> Column:
    """Average an array of probabilities in log-odds space and convert back to a probability."""
    return sigmoid(_array_mean(transform(probs, logit)))


def _array_mean(values: Column) -> Column:
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, size(values))
