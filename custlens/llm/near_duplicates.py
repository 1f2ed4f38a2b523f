"""Near-duplicate detection with bottom-k MinHash sketches.

1. Sketch each text with a single hash function, and deduplicate identical shingle sets.
2. Generate candidate pairs from an inverted index of the sketch values. Prefix filtering indexes
   each text under only as many of its rarest values as are needed to find every sketch that could
   pass step 3. This keeps most texts out of the posting lists for boilerplate.
3. Estimate each pair's similarity from the sketch of the union, then verify it on the full sets.

Members of a posting list are compared with a few representative pivots rather than pairwise, so
the cost of a near-duplicate cluster is linear in its size. This resolves short lists and any list
whose members end up connected. Members of the remaining lists are searched again on their full
shingle sets, where the bounds are tight, for every edge that would merge two components. The
number of candidates is never capped.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.llm.components import connected_components
from custlens.llm.rows import semi_join_documents, anti_join_documents
from custlens.llm.shingle_sets import (
    SimilarityConfig,
    are_similar,
    meets_threshold,
    hash_shingle_set,
    may_be_similar,
    summarize_shingle_set,
)
from custlens.llm.workspace import Materializer, workspace
from custlens.operators.joins import lookup_join
from custlens.runtime import materialize

_PIVOTS_PER_LIST = 3
_TILE_ROWS = 256


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    ``component_id`` is the smallest ``doc_id`` in the connected component of similar texts, and
    that document is marked ``kept``. Texts that are null or have no words match nothing. Rows with
    a null id also match nothing; they are kept and have a null component. Duplicate rows each get
    the same result. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select("doc_id", "text")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    with workspace(docs.sparkSession, "near-duplicates") as materializer:
        sketches = materializer(_with_shingle_summary(docs, config).drop("text"))
        shingle_sets = materializer(
            sketches.filter(is_eligible)
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("doc_id").alias("id"),
                F.count("*").alias("n_copies"),
                F.first("sketch").alias("sketch"),
            )
        )
        components = _cluster_shingle_sets(
            shingle_sets.select("id", "n_shingles", "sketch"),
            docs,
            config,
            materializer,
        )
        duplicates = _with_component(shingle_sets, components).filter(
            "n_copies > 1 OR component != id"
        )
        component_lookup = materializer(duplicates.select("digest", "component"))
        doc_digests = sketches.select("doc_id", "n_shingles", "digest")
        component = F.coalesce(F.when(is_eligible, F.col("component")), "doc_id")
        return materialize(
            lookup_join(doc_digests, component_lookup, ["digest"], "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component found by :func:`find_near_duplicates`, preserving all columns.

    If several rows share the retained id, the one whose text sorts first is kept.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .filter("NOT kept OR n_rows > 1")
    )
    unique_docs = anti_join_documents(docs, duplicate_ids.select("doc_id"))
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = F.min_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    deduplicated = (
        semi_join_documents(docs, repeated_ids).groupBy("doc_id").agg(first_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _with_shingle_summary(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    return docs.withColumn("set", summarize_shingle_set("text", config)).select(
        "doc_id", "text", "set.*"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _cluster_shingle_sets(
    shingle_sets: DataFrame,
    docs: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
) -> DataFrame:
    """Cluster distinct shingle sets, in the output format of :func:`connected_components`."""
    index = _build_inverted_index(
        shingle_sets, "sketch", config.least_estimate, materializer
    )
    indexed_docs = _with_shingle_summary(
        semi_join_documents(docs, materializer(index.select("id").distinct())), config
    )
    texts = materializer(
        indexed_docs.withColumnRenamed("doc_id", "id").dropDuplicates(["id", "digest"])
    )

    # With one non-pivot member, all pairs are still compared; a second one marks a long list.
    top_ranked = materializer(_select_pivots(index, _PIVOTS_PER_LIST + 2))
    candidates = _join_candidate_pairs(
        index, top_ranked.filter(F.col("place") <= _PIVOTS_PER_LIST), ["value"]
    )
    size_filter = _can_reach_threshold(
        F.least("a.n_shingles", "b.n_shingles"), _pair_size_sum(), config
    )
    components = connected_components(
        materializer(
            _verify_candidate_pairs(candidates.filter(size_filter), texts, config)
        ),
        materializer,
    )

    long_lists = top_ranked.filter(F.col("place") == _PIVOTS_PER_LIST + 2).select(
        "value"
    )
    unresolved = _find_unresolved_members(
        index.join(long_lists, "value"), components, materializer
    )
    if (
        unresolved.isEmpty()
        or (
            bridging_edges := _find_bridging_edges(
                unresolved, texts, config, materializer
            )
        ).isEmpty()
    ):
        return components
    return connected_components(components.union(bridging_edges), materializer)


def _build_inverted_index(
    shingle_sets: DataFrame,
    column: str,
    min_overlap: Fraction,
    materializer: Materializer,
) -> DataFrame:
    """Index each set under enough values to find every set containing ``min_overlap`` of it.

    This is prefix filtering. With values ordered from rarest to most frequent, two sets share at
    most the ``n_remaining`` values starting at their first common one. They therefore either both
    appear in that value's posting list or overlap too little to match.
    """
    postings = shingle_sets.select(
        "*", F.size(column).alias("n_values"), F.explode_outer(column).alias("value")
    ).drop(column)
    shared_values = materializer(postings.groupBy("value").count().filter("count > 1"))
    frequency_window = Window.partitionBy("id").orderBy(
        F.desc("count"), F.desc("value")
    )
    return materializer(
        postings.join(shared_values, "value")
        .withColumn("n_remaining", F.row_number().over(frequency_window))
        .filter(meets_threshold(F.col("n_remaining"), min_overlap, F.col("n_values")))
        .drop("count")
    )


def _select_pivots(index: DataFrame, n_pivots: int) -> DataFrame:
    """Return each posting list's members with the lowest fraction of rarer values, ranked."""
    pivot_window = Window.partitionBy("value").orderBy(
        (F.col("n_remaining") / F.col("n_values")).desc(), "n_shingles", "id"
    )
    ranked = index.withColumn("place", F.row_number().over(pivot_window))
    return ranked.filter(F.col("place") <= n_pivots)


def _find_unresolved_members(
    index: DataFrame, components: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``id, component`` for all members of posting lists that span multiple components."""
    members = materializer(_with_component(index.select("value", "id"), components))
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_lists = materializer(
        members.groupBy("value").agg(is_mixed).filter("is_mixed")
    )
    return materializer(
        members.join(mixed_lists, "value").select("id", "component").distinct()
    )


def _find_bridging_edges(
    unresolved: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    materializer: Materializer,
) -> DataFrame:
    """Find enough edges to merge all mergeable components, using an index of the full sets.

    Full sets identify representative members better than sketches do, so a second pivot pass runs
    before the exhaustive search. Members connected by that pass are treated as one component.
    """

    def find_edges(candidates: DataFrame) -> DataFrame:
        overlap_filter = _can_reach_threshold(
            F.least("a.n_remaining", "b.n_remaining"), _pair_size_sum(), config
        )
        return materializer(
            _verify_candidate_pairs(
                candidates.filter("a.component != b.component").filter(overlap_filter),
                texts,
                config,
            )
        )

    hashes = hash_shingle_set("text", config).alias("hashes")
    shingle_sets = materializer(
        texts.join(unresolved, "id").select("id", "component", "n_shingles", hashes)
    )
    index = _build_inverted_index(
        shingle_sets, "hashes", config.threshold, materializer
    )
    pivot_edges = find_edges(
        _join_candidate_pairs(
            index, materializer(_select_pivots(index, _PIVOTS_PER_LIST)), ["value"]
        )
    )
    reassignments = materializer(
        _largest_neighbour_components(pivot_edges, unresolved, materializer)
    )
    relabelled = index.join(reassignments, "id", "left")
    updated_index = materializer(
        relabelled.withColumn("component", F.coalesce("joined", "component"))
    )
    return pivot_edges.union(
        find_edges(_pair_outliers_with_members(updated_index, config, materializer))
    )


def _largest_neighbour_components(
    edges: DataFrame, members: DataFrame, materializer: Materializer
) -> DataFrame:
    """Map each endpoint ``id`` to the largest of its own and adjacent components, as ``joined``."""
    component_sizes = materializer(
        members.join(materializer(members.groupBy("component").count()), "component")
    )
    adjacency = edges.selectExpr(
        "stack(4, high, low, low, high, high, high, low, low) AS (own, id)"
    )
    largest_component = F.max_by("component", F.struct("count", "component"))
    return (
        adjacency.join(component_sizes, "id")
        .groupBy("own")
        .agg(largest_component)
        .toDF("id", "joined")
    )


def _pair_outliers_with_members(
    index: DataFrame, config: SimilarityConfig, materializer: Materializer
) -> DataFrame:
    """Pair members outside a posting list's largest component with all members that could match.

    Both sides of the join are salted into tiles to spread a long posting list across tasks.
    """
    list_stats = materializer(
        index.groupBy("value", "component")
        .agg(F.count("*").alias("n"), F.min("n_shingles").alias("smallest"))
        .groupBy("value")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias(
                "largest_component"
            ),
            F.min("smallest").alias("smallest"),
            F.ceil(F.sum("n") / _TILE_ROWS).alias("member_tiles"),
            F.ceil((F.sum("n") - F.max("n")) / _TILE_ROWS).alias("stray_tiles"),
        )
        .filter("stray_tiles > 0")
    )

    def with_tile_keys(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(
            salt_col, F.pmod(F.xxhash64("id"), F.col(f"{salt_col}s"))
        )
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )

    members = index.join(list_stats, "value").filter(
        _can_reach_threshold(
            F.col("n_remaining"), F.col("n_shingles") + F.col("smallest"), config
        )
    )
    tiled_outliers = with_tile_keys(
        members.filter("component != largest_component"), "stray_tile", "member_tile"
    )
    tiled_members = with_tile_keys(members, "member_tile", "stray_tile")
    return _join_candidate_pairs(
        tiled_outliers, tiled_members, ["value", "stray_tile", "member_tile"]
    )


def _join_candidate_pairs(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    return left.alias("a").join(right.alias("b"), on).filter("a.id != b.id")


def _pair_size_sum() -> Column:
    return F.col("a.n_shingles") + F.col("b.n_shingles")


def _can_reach_threshold(
    overlap: Column, size_sum: Column, config: SimilarityConfig
) -> Column:
    return meets_threshold(overlap, config.threshold, size_sum - overlap)


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter candidate pairs by their sketches, then verify the remaining pairs on the full text.

    Each join has its own shuffle on both sides, so Spark can split a hot pivot's skewed partition.
    """

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        for side in ("low", "high"):
            df = df.join(
                texts.select("id", column).toDF(side, f"{side}_{column}"), side
            )
        return df

    pairs = candidates.selectExpr(
        "greatest(a.id, b.id) AS high", "least(a.id, b.id) AS low"
    ).distinct()
    likely_pairs = join_both_sides(pairs, "sketch").filter(
        may_be_similar("low_sketch", "high_sketch", config)
    )
    verified_pairs = join_both_sides(likely_pairs, "text").filter(
        are_similar("low_text", "high_text", config)
    )
    return verified_pairs.select("high", "low")
