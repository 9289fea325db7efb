"""Cluster near-duplicate documents using b-bit MinHash.

Documents that share an LSH band are candidates. Candidates are filtered by their packed signatures,
then verified against their full shingle sets. A bucket may hold a large part of the corpus, so its
pairs are never fully enumerated. Only pairs that could still merge two clusters are compared:

1. Compare each document with the leader (smallest id) of each of its buckets. This resolves most buckets.
2. In buckets that still span several clusters, compare documents outside the largest cluster with
   a sample of the members.
3. Compare those documents with all members, tile by tile, so no candidate is missed. Two exact bounds
   prune pairs in large buckets. First, documents with too many shingles exclusive to their cluster are
   dropped, which removes those that merely share a passage. Second, a parity bitmap of each full set
   rejects pairs just below the threshold, which the estimate cannot distinguish from true matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    md5,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from cabledger.llm.batches import (
    select_non_null_texts,
    text_or_empty,
    with_struct_fields,
)
from cabledger.llm.components import connected_components
from cabledger.llm.groups import deduplicate_wide_rows, group_sizes, salted_group_join
from cabledger.llm.minhash import MinHash, min_symmetric_difference
from cabledger.operators.frames import unique_column_name
from cabledger.operators.joins import skew_safe_join
from cabledger.sources.tables import create_small_df
from cabledger.sources.workspace import checkpointed

# Sample size per bucket in step 2. Buckets with more members are treated as large.
DRAWN_MEMBERS = 16
TILE_SIDE = 1024

# A true match's estimate falls this many standard deviations short about once in a million times.
_ESTIMATE_MARGIN = 5


def find_near_duplicate_clusters(
    docs: DataFrame, threshold_pct: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold_pct``
    percent. ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Texts that are null or have no words are never linked. Neither are rows with a null id,
    which are kept with a null component. Rows that share an id are treated as one document.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = checkpointed(
        with_struct_fields(texts, minhash.sketch(text_or_empty())).drop("text")
    )
    distinct_sketches = checkpointed(
        sketches.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
            *(first(name).alias(name) for name in ("n_shingles", "bands", "signature")),
        )
    )
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    labels = _ClusterLinker(
        distinct_sketches.filter(is_linkable),
        select_non_null_texts(docs),
        threshold_pct,
        minhash,
    ).labels()
    clusters = _with_cluster_label(
        distinct_sketches.select("set_digest", "doc_id"), labels
    ).drop("doc_id")
    clustered_docs = salted_group_join(
        sketches.select("doc_id", "n_shingles", "set_digest"),
        clusters,
        "set_digest",
        distinct_sketches,
    )
    component = when(is_linkable, col("class")).otherwise(col("doc_id"))
    is_representative = component.eqNullSafe(col("doc_id"))
    return clustered_docs.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one unchanged row per near-duplicate cluster, plus all rows with a null id."""
    clusters = find_near_duplicate_clusters(docs, threshold_pct, minhash).dropna(
        subset="doc_id"
    )
    stats_by_id = clusters.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n_rows")
    )
    duplicate_ids = checkpointed(stats_by_id.filter("NOT kept OR n_rows > 1"))
    unique_docs = skew_safe_join(
        docs, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    repeated_docs = skew_safe_join(
        docs, duplicate_ids.filter("kept").select("doc_id"), ["doc_id"], "left_semi"
    )
    row_col = unique_column_name(docs, "row")
    deduplicated_docs = repeated_docs.groupBy("doc_id").agg(
        min_by(struct("*"), md5(to_json(struct("*")))).alias(row_col)
    )
    return unique_docs.union(deduplicated_docs.select(f"{row_col}.*"))


class _ClusterLinker:
    """Merges distinct shingle sets into clusters, tracking current labels and the pairs already compared."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        threshold_pct: int,
        minhash: MinHash,
    ) -> None:
        self._percent = threshold_pct
        self._minhash = minhash
        self._labels = create_small_df(
            sketches.sparkSession, [], "node bigint, root bigint"
        )
        self._tried = self._labels.toDF("doc_id", "other_doc_id")
        entries = sketches.select("doc_id", explode("bands").alias("bucket"))
        buckets = entries.groupBy("bucket").agg(
            count("*").alias("n_rows"), F.min("doc_id").alias("other_doc_id")
        )
        shared_buckets = checkpointed(buckets.filter("n_rows > 1"))
        self._entries = checkpointed(
            salted_group_join(
                entries, shared_buckets.drop("n_rows"), "bucket", shared_buckets
            )
        )
        candidates = checkpointed(self._entries.select("doc_id").distinct())
        self._texts = deduplicate_wide_rows(
            checkpointed(skew_safe_join(texts, candidates, ["doc_id"], "left_semi")),
            "doc_id",
        )
        profiles = sketches.select("doc_id", "signature", "n_shingles")
        self._profiles = checkpointed(profiles.join(candidates, "doc_id", "left_semi"))

    def labels(self) -> DataFrame:
        self._confirm(_select_best_pair_per_document(self._leader_pairs()))
        entries = self._unsettled(self._entries)
        if entries.isEmpty():
            return self._labels
        if self._confirm(
            _select_best_pair_per_document(
                self._pairs_across(
                    entries.join(self._profiles, "doc_id"), DRAWN_MEMBERS
                )
            )
        ):
            entries = self._unsettled(entries)
        self._confirm(self._pairs_across(self._possible_partners(entries)))
        return self._labels

    def _leader_pairs(self) -> DataFrame:
        pairs = (
            self._entries.filter("other_doc_id < doc_id")
            .select("doc_id", "other_doc_id")
            .distinct()
        )
        sizes = group_sizes(pairs, "other_doc_id")
        pairs_with_profiles = pairs.join(self._profiles, "doc_id")
        return self._plausible(
            salted_group_join(
                pairs_with_profiles,
                _with_other_prefix(self._profiles),
                "other_doc_id",
                sizes,
            )
        )

    def _unsettled(self, entries: DataFrame) -> DataFrame:
        """Return entries of multi-cluster buckets; ``n_minor`` of ``n_rows`` are outside the largest cluster, ``major``."""
        labelled_entries = _with_cluster_label(
            entries.select("bucket", "doc_id"), self._labels
        )
        buckets = (
            labelled_entries.groupBy("bucket", "class")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("n_rows"),
                (F.sum("count") - F.max("count")).alias("n_minor"),
                max_by("class", "count").alias("major"),
            )
        )
        unresolved_buckets = checkpointed(buckets.filter("n_minor > 0"))
        return checkpointed(
            salted_group_join(
                labelled_entries, unresolved_buckets, "bucket", unresolved_buckets
            )
        )

    def _possible_partners(self, entries: DataFrame) -> DataFrame:
        """Join entries to their profiles. In large buckets, drop those with too little overlap and add ``parities``."""
        is_large_bucket = col("n_rows") > DRAWN_MEMBERS
        small_bucket_entries = entries.filter(~is_large_bucket).withColumn(
            "parities", lit(None).cast("array<bigint>")
        )
        large_bucket_docs = checkpointed(
            entries.filter(is_large_bucket).select("doc_id", "class").distinct()
        )
        if large_bucket_docs.isEmpty():
            return small_bucket_entries.join(self._profiles, "doc_id")
        candidate_texts = skew_safe_join(
            self._texts,
            checkpointed(self._sharing_enough(large_bucket_docs)),
            ["doc_id"],
            "left_semi",
        )
        bitmaps = checkpointed(
            candidate_texts.select(
                "doc_id", self._minhash.parities(col("text")).alias("parities")
            )
        )
        pruned_entries = self._unsettled(
            entries.filter(is_large_bucket).join(bitmaps, "doc_id", "left_semi")
        )
        return small_bucket_entries.unionByName(
            pruned_entries.join(bitmaps, "doc_id")
        ).join(self._profiles, "doc_id")

    def _sharing_enough(self, candidates: DataFrame) -> DataFrame:
        """Return ids of documents that may share enough shingles to match another cluster in ``candidates``.

        To avoid a join, a shingle exclusive to one cluster counts only against the min and max ``doc_id`` containing it.
        """
        shingle_sets = skew_safe_join(self._texts, candidates, ["doc_id"]).withColumn(
            "shingles", self._minhash.shingles(col("text"))
        )
        shingle_stats = (
            shingle_sets.select("doc_id", "class", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                (F.min("class") == F.max("class")).alias("is_private"),
                array_distinct(array(F.min("doc_id"), F.max("doc_id"))).alias(
                    "holders"
                ),
            )
        )
        exclusive_counts = (
            shingle_stats.filter("is_private")
            .select(explode("holders").alias("doc_id"))
            .groupBy("doc_id")
            .count()
        )
        candidate_stats = candidates.join(self._profiles, "doc_id").join(
            exclusive_counts, "doc_id", "left"
        )
        max_overlap = col("n_shingles") - zeroifnull("count")
        return candidate_stats.filter(
            100 * max_overlap >= self._percent * col("n_shingles")
        ).select("doc_id")

    def _pairs_across(
        self, entries: DataFrame, sample_size: int | None = None
    ) -> DataFrame:
        """Return candidate pairs of a bucket's minority members with all, or about ``sample_size``, members of other clusters."""
        n_minority_blocks = ceil(col("n_minor") / TILE_SIDE)
        n_member_blocks = lit(1) if sample_size else ceil(col("n_rows") / TILE_SIDE)
        members = (
            entries.filter(pmod(xxhash64("doc_id"), "n_rows") < sample_size)
            if sample_size
            else entries
        )
        minority_members = _replicate_across_blocks(
            entries.filter("class <> major"),
            "tile_row",
            n_minority_blocks,
            "tile_column",
            n_member_blocks,
        )
        members = _with_other_prefix(
            _replicate_across_blocks(
                members, "tile_column", n_member_blocks, "tile_row", n_minority_blocks
            )
        )
        same_tile = [
            col(key) == col(f"other_{key}")
            for key in ("bucket", "tile_row", "tile_column")
        ]
        pairs = minority_members.join(members, same_tile).filter("class <> other_class")
        return self._plausible(
            pairs,
            (
                0
                if sample_size
                else min_symmetric_difference("parities", "other_parities")
            ),
        )

    def _plausible(
        self, pairs: DataFrame, min_difference: Column | int = 0
    ) -> DataFrame:
        """Keep pairs whose set sizes, ``estimate`` and ``min_difference`` allow a match, running the cheapest check first."""
        threshold = self._percent / 100
        size = col("n_shingles")
        other_size = col("other_n_shingles")
        min_estimate = threshold - _ESTIMATE_MARGIN * self._minhash.estimate_error(
            threshold
        )
        estimate = self._minhash.estimate("signature", "other_signature")

        def can_meet_threshold(n_differing: Column | int) -> Column:
            return (100 - self._percent) * (size + other_size) >= (
                100 + self._percent
            ) * n_differing

        is_candidate = (
            can_meet_threshold(F.abs(size - other_size))
            & (estimate >= min_estimate)
            & can_meet_threshold(min_difference)
        )
        return pairs.filter(is_candidate).select(
            "doc_id", "other_doc_id", estimate.alias("estimate")
        )

    def _confirm(self, pairs: DataFrame) -> bool:
        """Verify new ``pairs`` by exact Jaccard similarity, merge matching clusters, and return whether any pair matched."""
        id_cols = ("doc_id", "other_doc_id")
        pairs = checkpointed(
            pairs.select(greatest(*id_cols), least(*id_cols))
            .toDF(*id_cols)
            .subtract(self._tried)
        )
        if pairs.isEmpty():
            return False
        pairs_with_texts = pairs
        for id_col, other_id_col, texts in zip(
            id_cols, reversed(id_cols), (self._texts, _with_other_prefix(self._texts))
        ):
            sizes = group_sizes(pairs, id_col)
            required_texts = skew_safe_join(
                texts, sizes.select(id_col), [id_col], "left_semi"
            )
            pairs_with_texts = salted_group_join(
                pairs_with_texts, required_texts, id_col, sizes, spread_by=other_id_col
            )
        is_link = self._minhash.similar(col("text"), col("other_text"), self._percent)
        links = checkpointed(pairs_with_texts.filter(is_link).select(*id_cols))
        self._tried = self._tried.union(pairs)
        if links.isEmpty():
            return False
        self._labels = connected_components(self._labels.union(links))
        return True


def _with_cluster_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_df = df.join(labels.toDF("doc_id", "class"), "doc_id", "left")
    return labelled_df.withColumn("class", coalesce("class", "doc_id"))


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _replicate_across_blocks(
    entries: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each entry to one ``block_col`` block and replicate it across all ``other_block_col`` blocks."""
    assigned_entries = entries.withColumn(
        block_col, pmod(xxhash64("doc_id", "bucket"), n_blocks)
    )
    return assigned_entries.withColumn(
        other_block_col, explode(sequence(lit(0).cast("long"), n_other_blocks - 1))
    )


def _select_best_pair_per_document(pairs: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("doc_id").orderBy(desc("estimate"), "other_doc_id")
    return pairs.withColumn("place", row_number().over(rank_window)).filter("place = 1")
