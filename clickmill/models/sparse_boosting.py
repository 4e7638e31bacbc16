"""Gradient boosting on sparse vectors, with cost proportional to the number of non-zero entries.

MLlib densifies every vector, which takes hours for thousands of indicator features. This module
builds the same trees as its `GBTClassifier`, with the same thresholds rule, row sampling, gain and
leaf values. It differs only in breaking ties by lowest feature index and in computing thresholds
from all rows instead of a sample.

Executors cache their rows in *blocks*, indexed by *runs*: each run lists the rows that share one
value of one feature. For each tree level, tasks aggregate their rows into histograms, and only
these reach the driver. Histograms hold integers, so the trees do not depend on summation order.
"""

import math
import operator
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from types import SimpleNamespace as Block

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clickmill.functions.vectors import as_sparse
from clickmill.models.settings import BoostingSettings
from clickmill.models.trees import LEAF, ROOT, Model, Node, Tree, build_tree

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_TASK = 125_000

# Tasks take more rows when rows have fewer entries than this, up to the maximum growth factor.
_FULL_ROW_CELLS = 64
_MAX_TASK_GROWTH = 4

# Blocks store row sampling masks for this many rounds. Rebuilding them also truncates lineage.
ROUNDS_PER_READING = 32

# Maximum (node, threshold) histogram entries per task. A pass always covers at least one node.
SUMS_PER_PASS = 500_000

_MERGE_BATCH_SIZE = 16
_MEAN_TOLERANCE = 1e-9

# Indices of the histogram statistics: row count, sum of weights and sum of weighted targets.
_ROWS, _WEIGHT, _TARGET = range(3)


def task_count(n_rows: int, cells_per_row: int) -> int:
    """Return the number of training tasks. Tasks relaunch for every level, so avoid small ones."""
    growth = min(max(_FULL_ROW_CELLS // max(cells_per_row, 1), 1), _MAX_TASK_GROWTH)
    return math.ceil(n_rows / (growth * ROWS_PER_TASK))


def boost_sparse(
    examples: DataFrame,
    settings: BoostingSettings,
    n_rounds: int,
    n_rows: int,
    weight: float,
    n_tasks: int,
) -> Model:
    """Fit trees on `n_rows` examples (`features`, `label`, `weight`) of the given total weight."""
    # Targets are at most 4 in magnitude, so this fixed-point scale keeps sums within 62 bits.
    scale = 2.0 ** math.floor(60 - math.log2(weight))
    model, splits, cached_rdds = [], None, []
    try:
        for round_no in range(n_rounds):
            if sample_bit := round_no % ROUNDS_PER_READING:
                blocks, new_trees = cached_rdds[-1], model[-1:]
            else:
                next_rounds = range(
                    round_no, min(round_no + ROUNDS_PER_READING, n_rounds)
                )
                blocks, new_trees = _read_blocks(
                    examples, n_tasks, settings, next_rounds
                ), list(model)
            if splits is None:
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                splits = _find_split_candidates(
                    blocks, weight, min(settings.max_bins, n_rows)
                )
            if not sample_bit:
                blocks = blocks.map(partial(_assign_histogram_slots, splits))
            blocks = blocks.map(partial(_start_round, new_trees, sample_bit, scale))
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            step = 2 * (settings.learning_rate if model else 1)
            model.append(_grow(blocks, splits, settings, step))
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return model


def _read_blocks(
    examples: DataFrame, n_tasks: int, settings: BoostingSettings, rounds: range
) -> RDD:
    sample_mask_sql = " | ".join(
        f"IF(rand({settings.seed + round_no + 1}) < {settings.row_sample}D, {2**bit}L, 0L)"
        for bit, round_no in enumerate(rounds)
    )
    vectors = as_sparse(col("features")).alias("features")
    rows = examples.select(
        vectors, "label", "weight", expr(sample_mask_sql).alias("draws")
    )
    packed = rows.coalesce(n_tasks).mapInArrow(_pack_blocks, "block binary")
    return packed.rdd.map(lambda row: pickle.loads(row.block))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices, values = (
            batch["features"].field(name) for name in ("indices", "values")
        )
        encoded = values.flatten().dictionary_encode()
        distinct_values, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        row_bits = len(batch).bit_length()
        n_distinct = max(len(distinct_values), 1)
        sort_keys = indices.flatten().to_numpy().astype(np.int64)
        sort_keys *= n_distinct
        sort_keys += ranks[encoded.indices.to_numpy()]
        sort_keys <<= row_bits
        sort_keys |= np.arange(len(batch), dtype=np.int32).repeat(
            values.value_lengths().to_numpy()
        )
        sort_keys = sort_keys[values.flatten().to_numpy() != 0]
        sort_keys.sort()
        rows = (sort_keys & (2**row_bits - 1)).astype(np.min_scalar_type(len(batch)))
        sort_keys >>= row_bits
        run_starts = np.flatnonzero(
            np.append(True, sort_keys[1:] != sort_keys[:-1])[: len(sort_keys)]
        )
        block = Block(
            rows=rows,
            bounds=np.append(run_starts, len(sort_keys)).astype(np.int32),
            features=(sort_keys[run_starts] // n_distinct).astype(np.int32),
            values=distinct_values[sort_keys[run_starts] % n_distinct],
            signs=2 * batch["label"].to_numpy().astype(np.int8) - 1,
            weights=batch["weight"].to_numpy(),
            draws=batch["draws"].to_numpy(),
            log_odds=np.zeros(len(batch)),
        )
        yield pa.record_batch([[pickle.dumps(block)]], ["block"])


def _find_split_candidates(blocks: RDD, weight: float, n_bins: int) -> np.ndarray:
    """Return all candidate splits as complex numbers, which sort by feature and then threshold."""
    n_partitions = blocks.getNumPartitions()

    def merge_weights(tables: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray]:
        keys, weights = map(
            np.concatenate, zip((np.zeros(0, complex), np.zeros(0)), *tables)
        )
        distinct_keys, _, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        return distinct_keys, np.bincount(inverse, weights)

    def sum_value_weights(blocks: Iterator[Block]) -> Iterator[tuple[int, tuple]]:
        keys, weights = merge_weights(
            (
                b.features + 1j * b.values,
                np.add.reduceat(b.weights[b.rows], b.bounds[:-1]),
            )
            for b in blocks
        )
        partition_ids = keys.real % n_partitions
        return (
            (n, (keys[partition_ids == n], weights[partition_ids == n]))
            for n in range(n_partitions)
        )

    def compute_splits(tables: Iterable[tuple]) -> np.ndarray:
        keys, weights = merge_weights(tables)
        features, starts = np.unique(keys.real, return_index=True)
        by_feature = zip(
            features, np.split(keys.imag, starts[1:]), np.split(weights, starts[1:])
        )
        splits = (
            feature + 1j * _compute_thresholds(*stats, weight, n_bins)
            for feature, *stats in by_feature
        )
        return np.concatenate([np.zeros(0, complex), *splits])

    candidates = (
        blocks.mapPartitions(sum_value_weights)
        .groupByKey(n_partitions)
        .values()
        .map(compute_splits)
        .collect()
    )
    return np.sort(np.concatenate(candidates))


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, total: float, n_bins: int
) -> np.ndarray:
    """Return the midpoints between a feature's values, reduced to weighted quantiles if too many."""
    if (zero_weight := total - weights.sum()) > 1e-12 * total:
        zero_idx = values.searchsorted(0)
        values = np.concatenate([values[:zero_idx], [0], values[zero_idx:]])
        weights = np.concatenate(
            [weights[:zero_idx], [zero_weight], weights[zero_idx:]]
        )
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    bin_nos = np.arange(1, n_bins)
    nearest_idx = (weights.cumsum() - weights / 2)[1:].searchsorted(
        bin_nos * total / n_bins, "right"
    )
    distinct_idx = np.maximum.accumulate(nearest_idx - bin_nos) + bin_nos
    return midpoints[distinct_idx[distinct_idx < len(midpoints)]]


def _assign_histogram_slots(splits: np.ndarray, block: Block) -> Block:
    """Assign each run the slot of the last split between zero and its value, or a spare if none."""
    is_positive = block.values > 0
    slots = splits.searchsorted(block.features + 1j * block.values) - is_positive
    run_splits = np.append(splits, LEAF)[slots]
    crosses_split = (run_splits.real == block.features) & (
        (run_splits.imag >= 0) == is_positive
    )
    block.slots = np.where(crosses_split, slots, len(splits)).astype(np.int32)
    return block


def _start_round(
    new_trees: Model, sample_bit: int, scale: float, block: Block
) -> Block:
    """Update log-odds, row sample and targets: label signs in round one, then pseudo-residuals."""
    for tree in new_trees:
        block.log_odds = block.log_odds + tree["value"][_assign_leaves(tree, block)]
    targets = block.signs
    if new_trees:
        with np.errstate(over="ignore"):
            targets = 4 * block.signs / (1 + np.exp(block.signs * block.log_odds))
    block.is_drawn = (block.draws >> sample_bit) & 1 == 1
    block.terms = np.rint(
        [scale * block.weights, scale * block.weights * targets]
    ).astype(np.int64)
    return block


def _assign_leaves(tree: Tree, block: Block) -> np.ndarray:
    """Return each row's leaf index. Only rows on the non-zero side of a split are looked up."""
    node_indices = np.zeros(len(block.signs), np.int32)
    for node_idx, (_, feature, threshold, _, left, right) in enumerate(tree.tolist()):
        if feature != LEAF:
            first_run, end_run = block.features.searchsorted(
                np.array([feature, feature + 1], np.int32)
            )
            split_run = first_run + block.values[first_run:end_run].searchsorted(
                threshold, "right"
            )
            is_zero_left = threshold >= 0
            zero_child, nonzero_child = (left, right) if is_zero_left else (right, left)
            start, stop = block.bounds[
                [split_run, end_run] if is_zero_left else [first_run, split_run]
            ]
            rows = block.rows[start:stop]
            node_indices[rows[node_indices[rows] == node_idx]] = nonzero_child
            node_indices[node_indices == node_idx] = zero_child
    return node_indices


def _build_histograms(
    tree: Tree, node_nos: Sequence[int], n_splits: int, blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    """Yield histograms for the given leaves. The last slot holds a leaf's sampled row totals."""
    n_slots = n_splits + 2
    histograms = np.zeros((3, len(node_nos) * n_slots), np.int64)
    node_offsets = np.full(len(tree), -1)
    node_offsets[tree["node_no"].searchsorted(node_nos)] = (
        np.arange(len(node_nos)) * n_slots
    )

    def accumulate(block: Block, rows: np.ndarray, slots: np.ndarray) -> None:
        np.add.at(histograms[_ROWS], slots, 1)
        # An unpickled array has a copy of its dtype, which puts `add.at` on a much slower path.
        for stat_sums, terms in zip(histograms[_WEIGHT:], block.terms.view(np.int64)):
            np.add.at(stat_sums, slots, terms[rows])

    for block in blocks:
        offsets = node_offsets[_assign_leaves(tree, block)]
        is_active = block.is_drawn & (offsets >= 0)
        entries = np.flatnonzero(is_active[block.rows])
        rows = block.rows[entries].astype(np.intp)
        accumulate(
            block,
            rows,
            offsets[rows] + block.slots.repeat(np.diff(block.bounds))[entries],
        )
        accumulate(block, np.flatnonzero(is_active), offsets[is_active] + n_slots - 1)
    yield histograms.reshape(3, -1, n_slots).swapaxes(0, 1)


def _grow(
    blocks: RDD, splits: np.ndarray, settings: BoostingSettings, step: float
) -> Tree:
    """Grow a tree, aggregating only the smaller child and deriving its sibling by subtraction."""
    nodes = {ROOT: Node(ROOT)}
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _MERGE_BATCH_SIZE)), 1
    )
    nodes_per_pass = max(SUMS_PER_PASS // max(len(splits), 1), 1)
    # The slots in [low, high) hold the rows on the non-zero side of each split.
    split_indices = np.arange(len(splits))
    is_zero_left = splits.imag >= 0
    low = np.where(is_zero_left, split_indices, splits.real.searchsorted(splits.real))
    high = np.where(
        is_zero_left, splits.real.searchsorted(splits.real, "right"), split_indices + 1
    )

    def aggregate_histograms(node_nos: list[int]) -> np.ndarray:
        build_partial = partial(
            _build_histograms, build_tree(nodes.values()), node_nos, len(splits)
        )
        return blocks.mapPartitions(build_partial).treeReduce(
            operator.add, reduce_depth
        )

    def set_leaf(node_no: int, total: np.ndarray) -> None:
        nodes[node_no] = Node(
            node_no, value=step * (total[_TARGET] / max(total[_WEIGHT], 1))
        )

    (root_histogram,) = aggregate_histograms([ROOT])
    set_leaf(ROOT, root_histogram[:, -1])
    ready = [(ROOT, root_histogram)] if settings.depth else []
    pending = []
    while ready:
        for node_no, histogram in ready:
            prefix_sums = np.pad(histogram[:, :-2], ((0, 0), (1, 0))).cumsum(axis=1)
            nonzero_side = prefix_sums.take(high, axis=1) - prefix_sums.take(
                low, axis=1
            )
            zero_side = histogram[:, -1:] - nonzero_side
            if (
                best := _find_best_split(
                    zero_side, nonzero_side, settings.min_leaf_rows
                )
            ) is None:
                continue
            left, right = (
                (zero_side, nonzero_side)
                if is_zero_left[best]
                else (nonzero_side, zero_side)
            )
            nodes[node_no] = Node(node_no, int(splits[best].real), splits[best].imag)
            set_leaf(2 * node_no, left[:, best])
            set_leaf(2 * node_no + 1, right[:, best])
            if node_no.bit_length() < settings.depth:
                pending.append(
                    (
                        2 * node_no + int(right[_ROWS, best] < left[_ROWS, best]),
                        histogram,
                    )
                )
        ready, pending, parents = (
            [],
            pending[:-nodes_per_pass],
            dict(pending[-nodes_per_pass:]),
        )
        if parents:
            for (smaller_child, parent), histogram in zip(
                parents.items(), aggregate_histograms(list(parents))
            ):
                ready += [
                    (smaller_child, histogram),
                    (smaller_child ^ 1, parent - histogram),
                ]
    return build_tree(nodes.values())


def _find_best_split(
    zero_side: np.ndarray, nonzero_side: np.ndarray, min_leaf_rows: int
) -> int | None:
    """Return the index of the first split with the largest variance reduction, or None if no gain."""
    eligible = np.flatnonzero(
        np.minimum(zero_side[_ROWS], nonzero_side[_ROWS]) >= min_leaf_rows
    )
    zero_side, nonzero_side = (
        side.take(eligible, axis=1).astype(float) for side in (zero_side, nonzero_side)
    )
    mean_diff = np.abs(
        zero_side[_TARGET] / zero_side[_WEIGHT]
        - nonzero_side[_TARGET] / nonzero_side[_WEIGHT]
    )
    gains = np.where(
        mean_diff > _MEAN_TOLERANCE,
        zero_side[_WEIGHT] * nonzero_side[_WEIGHT] * mean_diff**2,
        0,
    )
    return int(eligible[gains.argmax()]) if gains.any() else None
