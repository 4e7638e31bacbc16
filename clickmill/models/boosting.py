"""Gradient-boosted tree training with patience-based early stopping.

Training uses MLlib, except for large sparse matrices, which use `sparse_boosting`.
"""

import logging
import math
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode_outer, transform, zip_with

from clickmill.functions.probability import clip_probability, sigmoid
from clickmill.functions.vectors import as_sparse
from clickmill.models.settings import BoostingSettings
from clickmill.models.sparse_boosting import boost_sparse, task_count
from clickmill.models.trees import (
    ROOT,
    Model,
    Node,
    build_tree,
    batch_trees,
    log_odds,
    compute_loss_curves,
    remap_feature_indices,
)
from clickmill.session import Item, Result, checkpoint, run_concurrently

# Number of rounds in the first fit, as a multiple of the early stopping patience.
FIRST_FIT_PATIENCES = 4

# Minimum factor by which the number of rounds grows from one fit to the next.
MIN_FIT_GROWTH = 1.5

# Target number of tasks per core when running fits concurrently.
TASKS_PER_CORE = 4

# Up to this many rows and cells, MLlib can densify sparse vectors cheaply.
MAX_UNPACKED_ROWS = 500_000
MAX_UNPACKED_CELLS = 50_000_000

# Number of vectors sampled to decide whether a matrix is sparse.
_SPARSITY_SAMPLE_ROWS = 100

_NODE_LINE_PATTERN = re.compile(
    r"^ *(?:If \(feature (\d+) <= (\S+)\)|Predict: (\S+))$", re.MULTILINE
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Fit:
    """The trees used for prediction, and the per-round losses up to the stopping round."""

    model: Model
    valid_losses: Sequence[float] = ()
    train_losses: Sequence[float] = ()

    @property
    def best_round(self) -> int:
        """The first round with the lowest validation loss, or the last round if not validated."""
        losses = self.valid_losses
        return losses.index(min(losses)) + 1 if losses else len(self.model)

    @property
    def valid_loss(self) -> float | None:
        """The validation loss at the best round, or None if there were no validation rows."""
        return self.valid_losses[self.best_round - 1] if self.valid_losses else None

    @property
    def train_loss(self) -> float | None:
        """The training loss at the best round, or None if it was not requested."""
        return self.train_losses[self.best_round - 1] if self.train_losses else None

    def widened(self, indices: Sequence[int]) -> "Fit":
        """Remap a fit trained on the given feature indices so it applies to the full vector."""
        return replace(self, model=remap_feature_indices(self.model, indices))

    def summary(self) -> dict[str, float | None]:
        """Return the best round and its losses for reporting."""
        return {
            name: getattr(self, name)
            for name in ("best_round", "train_loss", "valid_loss")
        }


def find_early_stopping_rounds(
    losses: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the best round and the stopping round of a loss curve, both 1-based.

    A round is an improvement if its loss is below all earlier losses. The curve stops `patience`
    rounds after the last improvement, even if later losses would be lower.
    """
    best_round = 1
    for round_no, loss in enumerate(losses, start=1):
        if loss < losses[best_round - 1]:
            best_round = round_no
        elif round_no - best_round >= patience:
            return best_round, round_no
    return best_round, len(losses)


def estimate_next_rounds(losses: Sequence[float], settings: BoostingSettings) -> int:
    """Estimate the number of rounds for the next fit when early stopping has not triggered yet.

    Extrapolates how fast the loss improvement decays between the last two windows of the curve,
    then adds twice the rounds needed for it to reach zero, plus the patience. An estimate close to
    `max_rounds` is rounded up to it, since a shorter fit would save little.
    """
    window_size = min(settings.patience, (len(losses) - 1) // 2)
    first, middle, last = (
        min(losses[: len(losses) - n * window_size]) for n in (2, 1, 0)
    )
    improvement = middle - last
    decay = (first - middle) - (middle - last)
    if decay <= 0:
        return settings.max_rounds
    rounds = (
        len(losses)
        + math.ceil(2 * window_size * improvement / decay)
        + settings.patience
    )
    rounds = max(rounds, math.ceil(MIN_FIT_GROWTH * len(losses)))
    return (
        rounds
        if MIN_FIT_GROWTH * rounds <= settings.max_rounds
        else settings.max_rounds
    )


def fit_all_rounds(examples_df: DataFrame, settings: BoostingSettings) -> Fit:
    """Fit on all of `examples_df` (`features`, `label`, `weight`) without validation."""
    return Fit(
        _export(_boost(examples_df, settings, settings.max_rounds), settings.max_rounds)
    )


def fit_and_validate(
    examples_df: DataFrame,
    is_holdout: Column,
    settings: BoostingSettings,
    train_losses: bool = False,
    labelled: DataFrame | None = None,
) -> Fit:
    """Fit on the examples where `is_holdout` is false, with early stopping on the holdout rows.

    If `examples_df` is a sample of `labelled`, validation uses all holdout rows in `labelled`.
    Training losses are always computed on the rows used for fitting.

    MLlib's built-in early stopping ends at the first round without improvement, and a fit cannot
    be resumed. So this runs a short fit first, and refits with more rounds only until early
    stopping triggers. Fits are deterministic, so a longer fit starts with the same trees.
    """
    train_df = examples_df.filter(~is_holdout)
    valid_df = (examples_df if labelled is None else labelled).filter(is_holdout)
    if examples_df.filter(is_holdout).isEmpty() and valid_df.isEmpty():
        logger.warning("there are no rows to validate on, so all trees are kept")
        return fit_all_rounds(train_df, settings)
    rounds = min(settings.max_rounds, FIRST_FIT_PATIENCES * settings.patience)
    while True:
        fitted = _boost(train_df, settings, rounds)
        valid_curve = _loss_curve(fitted, valid_df)
        best_round, last_round = find_early_stopping_rounds(
            valid_curve, settings.patience
        )
        if (
            last_round - best_round >= settings.patience
            or rounds == settings.max_rounds
        ):
            break
        rounds = estimate_next_rounds(valid_curve, settings)
    train_curve = _loss_curve(fitted, train_df)[:last_round] if train_losses else ()
    return Fit(
        _export(fitted, last_round if settings.all_trees else best_round),
        valid_curve[:last_round],
        train_curve,
    )


def fit_each(
    examples_df: DataFrame, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one fit per item, concurrently if a single fit would underutilise the cluster.

    Each running fit caches its own copy of the rows, so large fits run sequentially.
    """
    spark = examples_df.sparkSession
    target_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    n_tasks = examples_df.rdd.getNumPartitions()
    if size := _size_if_large_and_sparse(examples_df):
        *_, n_tasks = size
    return run_concurrently(
        spark, fit_fn, items, math.ceil(target_tasks / max(n_tasks, 1))
    )


def with_probs(
    rows: DataFrame, fits: Sequence[Fit], only: Column | None = None
) -> DataFrame:
    """Add `probs`: each fit's click probability for `features`, strictly between 0 and 1.

    Where `only` is not null, only the probability at that index is computed. Trees are sent to
    executors in batches with a bounded node count, and partial sums are checkpointed in between.
    """
    for batch_idx, models in enumerate(batch_trees([fit.model for fit in fits])):
        logits = log_odds(as_sparse(col("features")), models, only)
        if batch_idx:
            rows = checkpoint(rows)
            logits = zip_with("probs", logits, operator.add)
        rows = rows.withColumn("probs", logits)
    return rows.withColumn(
        "probs", transform("probs", lambda logit: clip_probability(sigmoid(logit)))
    )


def mean_predictions(rows: DataFrame, fits: Sequence[Fit]) -> list[float | None]:
    """Return each fit's mean predicted probability, or None per fit if `rows` is empty."""
    probs_df = with_probs(rows, fits).select(
        posexplode_outer("probs").alias("fit_no", "prob")
    )
    means = dict(probs_df.groupBy("fit_no").avg("prob").collect())
    return [means.get(fit_no) for fit_no in range(len(fits))]


def _size_if_large_and_sparse(examples_df: DataFrame) -> tuple[int, float, int] | None:
    """Return (row count, total weight, task count) if sparse and too large to densify, or None."""
    vector = as_sparse(col("features"))
    if not (
        sample_rows := examples_df.select(
            vector["size"], F.size(vector["values"])
        ).take(_SPARSITY_SAMPLE_ROWS)
    ):
        return None
    vector_sizes, n_stored = zip(*sample_rows)
    if 2 * sum(n_stored) > sum(vector_sizes):
        return None
    n_rows, total_weight = examples_df.agg(count("*"), F.sum("weight")).first()
    is_large = (
        n_rows > MAX_UNPACKED_ROWS or n_rows * vector_sizes[0] > MAX_UNPACKED_CELLS
    )
    return (
        (n_rows, total_weight, task_count(n_rows, max(n_stored))) if is_large else None
    )


def _boost(
    examples_df: DataFrame, settings: BoostingSettings, rounds: int
) -> GBTClassificationModel | Model:
    if size := _size_if_large_and_sparse(examples_df):
        return boost_sparse(examples_df, settings, rounds, *size)
    return GBTClassifier(
        weightCol="weight",
        maxIter=rounds,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_sample,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    ).fit(examples_df)


def _loss_curve(
    fitted: GBTClassificationModel | Model, examples_df: DataFrame
) -> list[float]:
    """Return the mean log loss per round, counting duplicates once. MLlib reports twice that."""
    if not isinstance(fitted, GBTClassificationModel):
        curve_df = compute_loss_curves(
            examples_df.withColumn("features", as_sparse(col("features"))), [fitted]
        )
        return [row.log_loss for row in sorted(curve_df.collect())]
    mllib_losses = fitted.evaluateEachIteration(
        examples_df.withColumn("weight", lit(1.0))
    )
    return [loss / 2 for loss in mllib_losses]


def _export(fitted: GBTClassificationModel | Model, rounds: int) -> Model:
    """Export the first `rounds` trees, rescaling MLlib's margin, which is half the log-odds."""
    if not isinstance(fitted, GBTClassificationModel):
        return fitted[:rounds]
    model = []
    for tree, weight in zip(fitted.trees[:rounds], fitted.treeWeights):
        model.append(build_tree(_parse_tree_nodes(tree.toDebugString, 2 * weight)))
        if len(model[-1]) != tree.numNodes:
            raise ValueError("MLlib described a tree in a way that is not understood")
    return model


def _parse_tree_nodes(description: str, scale: float) -> Iterator[Node]:
    """Parse nodes from MLlib's preorder debug string, the only form in which Python gets them."""
    stack = [ROOT]
    for feature, threshold, prediction in _NODE_LINE_PATTERN.findall(description):
        node_no = stack.pop()
        if prediction:
            yield Node(node_no, value=scale * float(prediction))
        else:
            yield Node(node_no, int(feature), float(threshold))
            stack += [2 * node_no + 1, 2 * node_no]
