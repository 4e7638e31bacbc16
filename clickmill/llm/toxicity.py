"""A toxicity classifier with identity-term bias mitigation.

Abusive text often names the group it targets, so a naive classifier learns that identity terms
are toxic. To counter this, identity terms are swapped in the labelled sentences and any change in
the log-odds is penalised (counterfactual logit pairing; Garg et al., 2019).

The model is a logistic regression on words and word prefixes, so a swap changes the log-odds by
dot(w, d), where d is the difference between the feature vectors. Training MLlib on the row d once
with each label adds 2 log(2 cosh(dot(w, d) / 2)) to the loss, a smooth approximation of
|dot(w, d)|. The penalty therefore needs no custom solver.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    expr,
    log,
    make_valid_utf8,
    struct,
    try_divide,
    when,
    xxhash64,
)

from clickmill.functions.vectors import select_sparse_vector
from clickmill.llm.expressions import null_to_empty
from clickmill.llm.identity_terms import (
    IDENTITY_GROUPS,
    WORD_PATTERN,
    IdentityTermSwapper,
)
from clickmill.llm.staging import materialize_and_free_shuffles
from clickmill.session import checkpoint

THRESHOLD = 0.7

# Prefix features let inflected forms of a word share weights.
STEM_LENGTHS = (4, 5, 6, 7)

# Features present in every text. The intercept feature is large so its weight is barely penalised.
# Length only matters from about a paragraph upwards, where words start to match by chance.
CONSTANT, LENGTH = "<constant>", "<length>"
_CONSTANT_VALUE, _PARAGRAPH_WORDS = 10.0, 100

_ROWS_PER_PARTITION = 20_000
_TEXT_BATCH_SIZE = 2_000
_EXAMPLES_SCHEMA = "names array<string>, cells array<double>, label int, weight double"
_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "names": pa.list_(pa.string()),
        "cells": pa.list_(pa.float64()),
        "label": pa.int32(),
        "weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity classifier.

    At most `max_labelled_rows` labels are used, sampled by a hash of the id. The model uses the top
    `max_features` features overrepresented in toxic texts whose G statistic is at least
    `min_evidence`, plus the features of all identity terms. `counterfactual_weight` is the weight
    of one identity-term mention relative to a labelled text; `ridge` is the L2 penalty strength.
    """

    max_labelled_rows: int = 50_000
    max_features: int = 2048
    min_evidence: float = 15.0
    ridge: float = 0.1
    counterfactual_weight: float = 4.0
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS
    max_iterations: int = 60


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> dict[str, float]:
    """Fit on documents whose `toxic` label is 0 or 1, and return the weight of each feature.

    Labels are joined on `doc_id`. Other label values and null ids are ignored, and an id with both
    labels is treated as toxic. Texts are deduplicated per label. With no labelled texts, the model
    is empty and scores every text 0.5.
    """
    labelled_df = materialize_and_free_shuffles(
        _sample_labelled_texts(docs_df, labels_df, settings.max_labelled_rows)
    )
    n_texts = labelled_df.count()
    if not n_texts:
        return {}
    swapper = IdentityTermSwapper(settings.identity_groups)
    toxic_features = _select_toxic_features(labelled_df, settings)
    feature_names = sorted(
        {CONSTANT, LENGTH, *toxic_features, *_iter_feature_names(swapper.alternatives)}
    )
    examples_df = checkpoint(
        _build_examples(
            labelled_df,
            frozenset(feature_names),
            swapper,
            settings.counterfactual_weight,
        )
        .repartition(math.ceil(n_texts / _ROWS_PER_PARTITION), "names", "cells")
        .sortWithinPartitions("names", "cells", "label")
        .withColumn(
            "features",
            select_sparse_vector(col("names"), col("cells"), pa.array(feature_names)),
        )
    )
    estimator = LogisticRegression(
        weightCol="weight",
        family="binomial",
        fitIntercept=False,
        standardization=False,
        regParam=settings.ridge / examples_df.agg(F.sum("weight")).first()[0],
        maxIter=settings.max_iterations,
    )
    return dict(
        zip(feature_names, estimator.fit(examples_df).coefficients.toArray().tolist())
    )


def score_toxicity(
    docs_df: DataFrame, weights: Mapping[str, float], threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    The score depends only on the text, which is never truncated, so duplicate rows get the same
    score and ids may be null. Null text is scored as an empty string.
    """

    @arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        feature_rows = (
            _extract_features(_words(text.as_py()), weights) for text in texts
        )
        logits = [
            math.fsum(weights[name] * value for name, value in row.items())
            for row in feature_rows
        ]
        return pa.array(logits, pa.float64())

    score = 1 / (1 + exp(-log_odds(make_valid_utf8(null_to_empty("text")))))
    scored_df = docs_df.withColumn("score", score)
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs_df: DataFrame, weights: Mapping[str, float], threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    scored_df = score_toxicity(
        docs_df.select("text", struct("*").alias("row")), weights, threshold
    )
    return scored_df.filter("predicted = 0").select("row.*")


def _words(text: str) -> set[str]:
    return set(WORD_PATTERN.findall(text.lower()))


def _iter_feature_names(words: Collection[str]) -> Iterator[str]:
    """Yield the whole words, each marked by a trailing space, and then their prefixes."""
    prefixes = ([word[:n] for word in words if len(word) >= n] for n in STEM_LENGTHS)
    return chain([word + " " for word in words], *prefixes)


def _extract_features(words: set[str], vocabulary: Collection[str]) -> dict[str, float]:
    counts = Counter(filter(vocabulary.__contains__, _iter_feature_names(words)))
    length = math.log1p(len(words) / _PARAGRAPH_WORDS)
    base_features = {CONSTANT: _CONSTANT_VALUE, LENGTH: length} if vocabulary else {}
    return {
        name: math.log2(1 + count) for name, count in counts.items()
    } | base_features


def _sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts. The label sample is broadcast, so only sampled texts are shuffled."""
    sample_df = (
        labels_df.select("doc_id", col("toxic").cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return texts_df.select(
        make_valid_utf8(null_to_empty("text")).alias("text"), "label"
    ).distinct()


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[tuple[str, int]]]:
    for batch in batches:
        for start in range(0, len(batch), _TEXT_BATCH_SIZE):
            yield zip(*batch.slice(start, _TEXT_BATCH_SIZE).to_pydict().values())


def _select_toxic_features(
    labelled_df: DataFrame, settings: ToxicitySettings
) -> list[str]:
    """Return the top features overrepresented in toxic texts, ranked by G statistic."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            counts_by_label = Counter(), Counter()
            for text, label in chunk:
                counts_by_label[label].update(set(_iter_feature_names(_words(text))))
            for label, counts in enumerate(counts_by_label):
                columns = {
                    "name": pa.array(list(counts), pa.string()),
                    "label": pa.array([label] * len(counts), pa.int64()),
                    "n_texts": pa.array(list(counts.values()), pa.int64()),
                }
                yield pa.record_batch(columns)

    counts_df = materialize_and_free_shuffles(
        labelled_df.mapInArrow(
            count_features, "name string, label bigint, n_texts bigint"
        )
        .groupBy("name")
        .agg(F.sum("n_texts").alias("n_all"), expr("sum(n_texts * label) AS n_toxic"))
    )
    toxic_rate = (
        counts_df.agg(try_divide(F.sum("n_toxic"), F.sum("n_all"))).first()[0] or 0.0
    )
    n_all, n_toxic = col("n_all"), col("n_toxic")
    g_statistic = sum(
        when(
            observed > 0, 2 * observed * log(try_divide(observed, n_all * rate))
        ).otherwise(0.0)
        for observed, rate in ((n_toxic, toxic_rate), (n_all - n_toxic, 1 - toxic_rate))
    )
    top_features_df = (
        counts_df.filter(
            (n_toxic > n_all * toxic_rate) & (g_statistic >= settings.min_evidence)
        )
        .orderBy(g_statistic.desc(), "name")
        .limit(settings.max_features)
    )
    return [row["name"] for row in top_features_df.collect()]


def _build_examples(
    labelled_df: DataFrame,
    vocabulary: frozenset[str],
    swapper: IdentityTermSwapper,
    swap_weight: float,
) -> DataFrame:
    """Build weighted examples from text features and counterfactual deltas, merging duplicates."""

    def iter_examples(
        text: str, label: int
    ) -> Iterator[tuple[dict[str, float], int, float]]:
        words = _words(text)
        yield _extract_features(words, vocabulary), label, 1.0
        # Pairing a text with itself adds no penalty, but stops MLlib ignoring constant features.
        yield from (({}, pair_label, 0.5) for pair_label in (0, 1))
        if swap_weight and not words.isdisjoint(swapper.alternatives):
            for sentence, swapped, pair_weight in swapper.pairs(text):
                delta = Counter(_extract_features(sentence, vocabulary))
                delta.subtract(_extract_features(swapped, vocabulary))
                yield from (
                    (delta, pair_label, swap_weight * pair_weight)
                    for pair_label in (0, 1)
                )

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            weights = Counter()
            for features, label, weight in chain.from_iterable(
                iter_examples(*row) for row in chunk
            ):
                names = tuple(sorted(name for name, value in features.items() if value))
                weights[names, tuple(features[name] for name in names), label] += weight
            rows = [(*example, weight) for example, weight in weights.items()]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _EXAMPLE_ARROW_TYPE))

    examples_df = labelled_df.mapInArrow(extract_examples, _EXAMPLES_SCHEMA)
    return materialize_and_free_shuffles(
        examples_df.groupBy("names", "cells", "label").agg(
            F.sum("weight").alias("weight")
        )
    )
