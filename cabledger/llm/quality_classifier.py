"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel, which reduces
training to a linear fit. The normal equations are aggregated across partitions, so all labels are
used without sampling, and the data collected to the driver scales only with the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    log1p,
    sqrt,
    stddev_pop,
    zeroifnull,
)

from cabledger.llm.batches import make_batch_udf
from cabledger.llm.text_statistics import shape_statistics
from cabledger.sources.workspace import checkpointed

_CALIBRATION_BINS = 1000
_MIN_STDDEV = 0.01
_VALUES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a Gaussian kernel with per-dimension standard deviations ``bandwidths``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, vectors: pa.Array) -> np.ndarray:
        points = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(self.frequencies))
        )
        cosine_features = np.cos(points @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack((cosine_features, np.ones(len(points))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and an isotonic calibration curve mapping ``raw_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray


def fit_quality_model(
    docs_with_counts: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from the output of ``with_text_counts``.

    ``bandwidth`` is the kernel width in standard deviations of the labelled documents. Labels with
    a null id, a null value or no matching document are ignored, and multiple labels per id are averaged.
    Calibration uses leave-one-out scores to avoid label leakage. If there are no labels, the model
    scores every document 0.5.
    """
    targets = labels.groupBy("doc_id").agg(avg("quality").alias("target")).dropna()
    examples = checkpointed(
        docs_with_counts.select(
            "doc_id", array(*_feature_columns()).alias("vector")
        ).join(targets, "doc_id")
    )
    stddevs = examples.agg(
        *(
            zeroifnull(stddev_pop(col("vector")[i]))
            for i in range(len(_feature_columns()))
        )
    ).first()
    features = FourierFeatures.draw(
        bandwidth * np.maximum(stddevs, _MIN_STDDEV), n_features, seed
    )
    gram, moments = _compute_normal_equations(examples, features)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock once the process has forked, as PySpark's has.
    gram_inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
    weights = gram_inverse @ moments
    return QualityModel(
        features, weights, *_fit_calibration(examples, features, weights, gram_inverse)
    )


def score_quality(docs_with_counts: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to the output of ``with_text_counts``.

    The score depends only on the text, so identical texts get the same score. Null text is treated as empty.
    """

    def predict_proba(vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                model.features(vectors) @ model.weights,
                model.raw_scores,
                model.probabilities,
            )
        )

    return docs_with_counts.withColumn(
        "score",
        make_batch_udf(predict_proba, "double", _VALUES_PER_BATCH)(
            array(*_feature_columns())
        ),
    )


def fit_isotonic_blocks(points: np.ndarray) -> np.ndarray:
    """Merge (x, y, weight) rows, sorted by x, into blocks of increasing mean y using pool adjacent violators."""
    blocks: list[np.ndarray] = []
    for x, y, weight in points:
        block = np.array([x * weight, y * weight, weight])
        while blocks and blocks[-1][1] * block[2] >= block[1] * blocks[-1][2]:
            block += blocks.pop()
        blocks.append(block)
    return np.array([(x / weight, y / weight, weight) for x, y, weight in blocks])


def _feature_columns() -> list[Column]:
    return [
        log1p("n_words"),
        1 / sqrt(col("n_words") + 1),
        *shape_statistics().values(),
    ]


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y by building one partial matrix per partition and summing them by row in Spark."""
    n_weights = len(features.phases) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            design_matrix = features(batch["vector"])
            sums += design_matrix.T @ np.column_stack(
                (design_matrix, batch["target"].to_numpy())
            )
        if sums.any():
            yield pa.record_batch(
                {"equation": np.arange(n_weights), "sums": list(sums)}
            )

    partial_sums = examples.mapInArrow(
        aggregate_partition, "equation bigint, sums array<double>"
    )
    equations = np.zeros((n_weights, n_weights + 1))
    for index, sums in (
        partial_sums.groupBy("equation")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        equations[index] = sums.toArray()
    return equations[:, :-1], equations[:, -1]


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def predict_leave_one_out(vectors: pa.Array, targets: pa.Array) -> pa.Array:
        design_matrix = features(vectors)
        leverage = (design_matrix @ gram_inverse * design_matrix).sum(axis=1)
        return pa.array(
            np.clip(
                (design_matrix @ weights - leverage * targets.to_numpy())
                / (1 - leverage),
                0,
                1,
            )
        )

    leave_one_out_udf = make_batch_udf(
        predict_leave_one_out, "double", _VALUES_PER_BATCH
    )
    scored = examples.withColumn("raw", leave_one_out_udf("vector", "target"))
    bins = scored.groupBy(floor(col("raw") * _CALIBRATION_BINS)).agg(
        avg("raw"), avg("target"), count("*")
    )
    blocks = fit_isotonic_blocks(
        np.array([row[1:] for row in sorted(bins.collect())] or [(0.5, 0.5, 1)])
    )
    return blocks[:, 0], np.clip(blocks[:, 1], 0, 1)
