"""Gradient-boosted tree settings and the defaults for each job."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for fitting one model.

    max_leaves: MLlib grows trees level-wise, so this caps the depth at the first level that can
        hold this many leaves.
    patience: boosting stops this many rounds after the last improvement in validation loss.
    min_leaf_rows: minimum rows per leaf. Replaces L1 and L2 regularisation, which MLlib lacks.
    max_fit_rows: approximate cap on the labelled rows used for training and validation, sampled by
        a hash of the id. Executors cache these rows during a fit. All rows are scored.
    all_trees: whether to predict with all trees up to the stopping round instead of the best round.
    """

    max_rounds: int
    learning_rate: float
    max_depth: int = 30
    max_leaves: int | None = None
    row_sample: float = 0.8
    patience: int = 100
    max_bins: int = 425
    min_leaf_rows: int = 20
    max_fit_rows: int = 2_000_000
    all_trees: bool = False
    seed: int = 2018

    def __post_init__(self) -> None:
        if (
            min(self.max_rounds, self.patience, self.min_leaf_rows, self.max_fit_rows)
            < 1
        ):
            raise ValueError("rounds, patience and numbers of rows must be positive")
        if self.max_leaves is not None and self.max_leaves < 2:
            raise ValueError("a tree needs room for two leaves")

    @property
    def depth(self) -> int:
        """The effective depth limit given `max_depth` and `max_leaves`."""
        if self.max_leaves is None:
            return self.max_depth
        return min(self.max_depth, (self.max_leaves - 1).bit_length())


@dataclass(frozen=True)
class FoldSettings:
    """The number of cross-validation folds and the random seed for assigning them."""

    count: int
    seed: int

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError("cross-validation needs two folds at least")


BASELINE = BoostingSettings(max_rounds=2000, learning_rate=0.05, max_depth=12)
ENSEMBLE = BoostingSettings(
    max_rounds=2000,
    learning_rate=0.05,
    max_leaves=48,
    row_sample=1.0,
    all_trees=True,
    seed=1000,
)
RANKING = BoostingSettings(max_rounds=2018, learning_rate=0.1, max_leaves=32)
FINAL = BoostingSettings(max_rounds=1500, learning_rate=0.1, max_leaves=60)

BASELINE_FOLDS = FoldSettings(5, seed=1000)
ENSEMBLE_FOLDS = FoldSettings(10, seed=1024)
SELECTION_FOLDS = FoldSettings(5, seed=2018)


def quick(settings: BoostingSettings) -> BoostingSettings:
    """Limit `settings` to a few shallow trees, to train a first model in seconds, not hours."""
    return replace(settings, max_rounds=6, max_depth=4)
