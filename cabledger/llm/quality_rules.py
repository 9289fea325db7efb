"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cabledger.llm.robust_covariance import (
    chi_squared_quantile,
    fit_estimates,
    squared_distance,
)
from cabledger.llm.text_statistics import (
    COUNT_COLUMNS,
    shape_statistics,
    with_text_counts,
)
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.workspace import checkpointed

# Scale floor for each shape statistic: the deviation considered normal in a source with near-zero variance.
# Sources with more variance use their fitted scale instead.
TOLERANCES = {
    "word_length": 0.15,
    "symbols": 0.04,
    "capitals": 0.06,
    "digits": 0.12,
    "punctuation": 0.08,
    "repeated_lines": 0.15,
    "repeated_words": 0.15,
}
# The robust fit favours long texts, whose ratios are stable. Below this length, sampling noise adds to the variance.
_STEADY_WORDS = 500
# A single number or repeated line affects short texts most, so the variance floor decreases between these lengths.
_TOLERANCE_WORDS = (100, 200)


@dataclass(frozen=True)
class QualityRules:
    """Fixed quality thresholds and outlier detection settings.

    ``support`` is the fraction of a pool used for the robust fit; the rest can safely be outliers.
    ``confidence`` is the chi-squared quantile that sets the distance above which a document is rejected.
    ``min_pool`` is the minimum number of documents required to fit an estimate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    confidence: float = 0.9999
    min_pool: int = 30

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "support must be at least 0.5 and below 1, and confidence between 0 and 1"
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``distance`` and ``kept`` for each row of ``docs``.

    ``base_failed`` flags texts that are null, empty, too short or too repetitive. The remaining
    documents are fitted and scored per ``lang`` and ``source``, with null treated as a regular value.
    A source with too few eligible documents falls back to its language, then to the whole corpus.
    If the corpus also has too few, ``distance`` is null and eligible documents are kept. Duplicate
    rows get the same result. Ids and other columns do not affect it.
    """
    features = checkpointed(_compute_quality_features(docs, col("doc_id"), rules))
    evaluated = _with_quality_verdict(
        features, _fit_pool_estimates(features, rules), rules
    )
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged.

    Text counts are computed twice, once to fit and once to filter, so that documents are joined to
    one estimate per source rather than to per-document results that grow with the corpus.
    """
    estimates = _fit_pool_estimates(
        checkpointed(_compute_quality_features(docs, col("doc_id"), rules)), rules
    )
    return (
        _with_quality_verdict(
            _compute_quality_features(docs, struct("*").alias("row"), rules),
            estimates,
            rules,
        )
        .filter("kept")
        .select("row.*")
    )


def _compute_quality_features(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    """Return ``passthrough_col``, ``lang``, ``source``, counts, ``base_failed`` and a feature ``vector`` per row."""
    statistics = shape_statistics()
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        with_text_counts(docs.select(passthrough_col, "lang", "source", "text"))
        .drop("text")
        .withColumns(
            {
                "base_failed": (col("n_words") < rules.min_words) | too_repetitive,
                "vector": array(
                    *(
                        statistics[name] / tolerance
                        for name, tolerance in TOLERANCES.items()
                    )
                ),
            }
        )
    )


def _fit_pool_estimates(features: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the selected pool's robust estimate for each ``lang`` and ``source`` that has a large enough pool."""
    eligible = features.filter(~col("base_failed"))
    selected_pools = checkpointed(_select_narrowest_pools(eligible, rules.min_pool))
    memberships = eligible.select(explode(_candidate_pools()).alias("pool"), "vector")
    points = skew_safe_join(
        memberships, selected_pools.select("pool").distinct(), ["pool"], "left_semi"
    )
    return checkpointed(
        skew_safe_join(
            selected_pools,
            fit_estimates(points, len(TOLERANCES), rules.support),
            ["pool"],
        )
    )


def _with_quality_verdict(
    features: DataFrame, estimates: DataFrame, rules: QualityRules
) -> DataFrame:
    scored = skew_safe_join(features, estimates, ["lang", "source"], "left")
    scored = scored.withColumn("vector", _length_weighted_vector())
    scored = scored.withColumn("distance", sqrt(squared_distance(len(TOLERANCES))))
    is_inlier = (
        zeroifnull("distance")
        <= chi_squared_quantile(rules.confidence, len(TOLERANCES)) ** 0.5
    )
    return scored.withColumn("kept", ~col("base_failed") & is_inlier)


def _length_weighted_vector() -> Column:
    """Rescale ``vector`` around ``centre``, since a ratio's variance is inversely proportional to text length."""
    min_length, max_length = _TOLERANCE_WORDS
    fitted_weight = least("n_words", lit(_STEADY_WORDS)) / _STEADY_WORDS
    floored_weight = (
        greatest(least("n_words", lit(max_length)), lit(min_length)) / min_length
    )

    def scale_deviation(value: Column, index: Column) -> Column:
        centre = col("centre")[index]
        return centre + (value - centre) * sqrt(
            when(col("floored")[index], floored_weight).otherwise(fitted_weight)
        )

    return transform("vector", scale_deviation)


def _select_narrowest_pools(eligible: DataFrame, min_pool: int) -> DataFrame:
    """Select the most specific pool with at least ``min_pool`` documents for each ``lang`` and ``source``."""
    source_counts = checkpointed(eligible.groupBy("lang", "source").count())
    memberships = source_counts.select(
        "*", posexplode(_candidate_pools()).alias("breadth", "pool")
    )
    large_pools = (
        memberships.groupBy("pool")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_pool)
    )
    candidates = skew_safe_join(memberships, large_pools, ["pool"], "left_semi")
    return candidates.groupBy("lang", "source").agg(
        min_by("pool", "breadth").alias("pool")
    )


def _candidate_pools() -> Column:
    """Return a row's pool ids, most specific first: language and source, language, then the whole corpus."""
    scopes = (array("lang", "source"), array("lang"))
    return array(*(xxhash64(to_json(scope)) for scope in scopes), lit(0).cast("long"))
