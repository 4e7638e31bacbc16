"""Score feature vectors with boosted trees, evaluating multiple models in a single pass.

MLlib can neither truncate a model to its best round nor load an externally trained one, so both
fitted and saved models are evaluated from plain node lists on Arrow batches.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, try_divide

from clickmill.functions.probability import EPSILON

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1
ROOT = 1

# Rows are unpacked into dense blocks of at most this many cells.
BLOCK_CELLS = 2**24

# Maximum number of nodes sent to the executors at once. Any more require additional passes.
NODES_PER_PASS = 2_000_000

_MISSING_INDEX = -1


class Node(NamedTuple):
    """A split on the vector index `feature`, or a `LEAF` that adds `value` to the log-odds.

    Values at or below the threshold go from node n to node 2n, and all others to node 2n + 1.
    """

    node_no: int
    feature: int = LEAF
    threshold: float = 0.0
    value: float = 0.0


# A tree is an array of nodes sorted by node number. Each also stores its children's array indices.
Tree = np.ndarray
Model = Sequence[Tree]

_TREE_DTYPE = np.dtype(
    {
        "names": [*Node._fields, "left", "right"],
        "formats": ["i8", "i4", "f8", "f8", "i4", "i4"],
    }
)


def build_tree(nodes: Iterable[Node]) -> Tree:
    """Link nodes into a tree. A path that ends at a missing node contributes zero."""
    sorted_nodes = sorted(node for node in nodes if node.node_no >= ROOT)
    indices = {node.node_no: idx for idx, node in enumerate(sorted_nodes)}
    linked_nodes = [
        (
            *node,
            indices.get(2 * node.node_no, _MISSING_INDEX),
            indices.get(2 * node.node_no + 1, _MISSING_INDEX),
        )
        for node in sorted_nodes
    ]
    return np.array(linked_nodes, _TREE_DTYPE)


def count_splits(model: Model) -> dict[int, int]:
    """Return the number of splits on each feature index."""
    features = np.concatenate([tree["feature"] for tree in model])
    used_features, counts = np.unique(features[features != LEAF], return_counts=True)
    return dict(zip(used_features.tolist(), counts.tolist()))


def remap_feature_indices(model: Model, index_map: Sequence[int]) -> Model:
    """Return a copy of the model with each feature index `i` replaced by `index_map[i]`."""
    remapped = [tree.copy() for tree in model]
    for tree in remapped:
        is_split = tree["feature"] != LEAF
        tree["feature"][is_split] = np.asarray(index_map)[tree["feature"][is_split]]
    return remapped


def batch_trees(models: Sequence[Model]) -> Iterator[list[Model]]:
    """Yield batches of at most `NODES_PER_PASS` nodes, each with one list of trees per model."""
    batch = [[] for _ in models]
    capacity = NODES_PER_PASS
    for model_no, model in enumerate(models):
        for tree in model:
            if len(tree) > NODES_PER_PASS:
                raise ValueError(f"a tree has more than {NODES_PER_PASS} nodes")
            if len(tree) > capacity:
                yield batch
                batch = [[] for _ in models]
                capacity = NODES_PER_PASS
            batch[model_no].append(tree)
            capacity -= len(tree)
    yield batch


def log_odds(
    vectors: Column, models: Sequence[Model], only: Column | None = None
) -> Column:
    """Return an array column with each model's log-odds for the row's sparse vector.

    Where `only` is not null, the row is scored by just the model at that index and gets NaN for
    the others.
    """
    used_features, models = _compact_features(models)

    @arrow_udf("array<double>")
    def apply_models(batch: pa.Array, *selector: pa.Array) -> pa.Array:
        selected = (
            selector[0].fill_null(_MISSING_INDEX).to_numpy()
            if selector
            else np.full(len(batch), _MISSING_INDEX)
        )
        scores = np.full((len(batch), len(models)), np.nan)
        for rows, block in _iter_dense_blocks(batch, used_features):
            for model_no, model in enumerate(models):
                row_mask = np.isin(selected[rows], (model_no, _MISSING_INDEX))
                subset = block if row_mask.all() else block.compress(row_mask, axis=1)
                scores[rows][row_mask, model_no] = sum(
                    _predict_leaf_values(tree, subset) for tree in model
                )
        offsets = pa.array(np.arange(len(batch) + 1) * len(models), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()))

    return apply_models(vectors) if only is None else apply_models(vectors, only)


def compute_loss_curves(labelled: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute `log_loss` per `model_no` and `round_no` from sparse `features` and `label`.

    Each task accumulates its rows' log-odds tree by tree and emits one partial sum per tree.
    """
    used_features, models = _compact_features(models)
    model_nos = np.repeat(
        np.arange(len(models), dtype=np.int32), [len(model) for model in models]
    )
    round_nos = np.array(
        [n + 1 for model in models for n in range(len(model))], np.int32
    )

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n_rows = np.zeros(len(round_nos)), 0
        for batch in batches:
            n_rows += len(batch)
            clicked = batch["label"].to_numpy() == 1
            for rows, block in _iter_dense_blocks(batch["features"], used_features):
                sums += [
                    loss
                    for model in models
                    for loss in _iter_round_losses(model, block, clicked[rows])
                ]
        columns = [model_nos, round_nos, sums, np.full(len(sums), n_rows)]
        yield pa.record_batch(columns, ["model_no", "round_no", "loss", "n_rows"])

    partial_sums = labelled.select("features", "label").mapInArrow(
        sum_losses, "model_no int, round_no int, loss double, n_rows bigint"
    )
    # Decimal sums are order-independent, so a no-op tree never appears to improve the loss.
    total_loss = F.sum(col("loss").cast("decimal(38, 20)")).cast("double")
    return partial_sums.groupBy("model_no", "round_no").agg(
        try_divide(total_loss, F.sum("n_rows")).alias("log_loss")
    )


def _iter_round_losses(
    model: Model, block: np.ndarray, clicked: np.ndarray
) -> Iterator[float]:
    logits = np.zeros(len(clicked))
    for tree in model:
        logits += _predict_leaf_values(tree, block)
        with np.errstate(over="ignore"):
            prob = np.clip(1 / (1 + np.exp(-logits)), EPSILON, 1 - EPSILON)
        yield -np.log(np.where(clicked, prob, 1 - prob)).sum()


def _predict_leaf_values(tree: Tree, block: np.ndarray) -> np.ndarray:
    """Return each row's leaf value, traversing the tree once for the whole block."""
    values = np.zeros(block.shape[1])
    nodes = tree.tolist()
    stack = [(0, np.arange(len(values)))] if nodes and nodes[0][0] == ROOT else []
    while stack:
        node_idx, rows = stack.pop()
        if node_idx == _MISSING_INDEX or not len(rows):
            continue
        _, feature, threshold, value, left, right = nodes[node_idx]
        if feature == LEAF:
            values[rows] = value
        else:
            goes_left = block[feature].take(rows) <= threshold
            stack += [(left, rows[goes_left]), (right, rows[~goes_left])]
    return values


def _compact_features(models: Sequence[Model]) -> tuple[np.ndarray, list[Model]]:
    """Return the feature indices used in splits, and the models reindexed to that subset."""
    used_features = np.unique(
        np.concatenate([[LEAF], *(t["feature"] for m in models for t in m)])
    )[1:]
    index_map = used_features.searchsorted(np.arange(used_features.max(initial=0) + 1))
    return used_features, [remap_feature_indices(model, index_map) for model in models]


def _iter_dense_blocks(
    vectors: pa.StructArray, used_features: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Densify sparse vectors, yielding (row slice, feature-major block) pairs for `used_features`.
    All other features are written to one extra trailing index, which no tree reads.
    """
    if not len(vectors):
        return
    index_map = np.full(vectors[0]["size"].as_py(), len(used_features), np.int32)
    index_map[used_features] = np.arange(len(used_features))
    rows_per_block = max(BLOCK_CELLS // (len(used_features) + 1), 1)
    for start in range(0, len(vectors), rows_per_block):
        indices, values = (
            vectors.field(name).slice(start, rows_per_block)
            for name in ("indices", "values")
        )
        rows = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy())
        block = np.zeros((len(used_features) + 1, len(values)))
        block[index_map[indices.flatten().to_numpy()], rows] = (
            values.flatten().to_numpy()
        )
        yield slice(start, start + len(values)), block
