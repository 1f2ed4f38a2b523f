from __future__ import annotations

import math
import random
from itertools import pairwise

import pytest

from custlens.llm import queries
from custlens.llm.components import connected_components
from custlens.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from custlens.llm.shingle_sets import (
    SimilarityConfig,
    hash_shingle_set,
    may_be_similar,
    summarize_shingle_set,
)
from custlens.llm.workspace import workspace
from custlens.operators.joins import BROADCAST_BYTES_KEY
from custlens.runtime import create_local_dataframe, get_shared_dir
from custlens.sources.filesystem import list_names
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_clashing_columns,
    make_words,
)
from tests.support import collect_as_dict, collect_rows


def assert_matches_brute_force(spark, texts, config=SimilarityConfig()):
    actual = collect_rows(find_near_duplicates(make_documents(spark, texts), config))
    assert actual == plain.near_duplicates(
        dict(enumerate(texts)), config.shingle_words, config.percent
    )
    return [component for _, _, component, _ in actual]


def test_corpus_components_match_brute_force(spark, text_dir, corpus):
    expected = plain.near_duplicates(collect_as_dict(corpus, "doc_id", "text"), 4)
    assert collect_rows(queries.near_duplicate_components(spark, text_dir)) == expected


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    first = make_words(504, "a")
    second = make_words(504, "b")
    texts = [
        " ".join(part)
        for part in (first, first[:404], first[:324], second, second[:403])
    ]
    texts += [
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{EDGE_CASE_TEXTS[-1]} more",
    ]
    assert assert_matches_brute_force(spark, texts)[:10] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
    ]


def test_finds_all_matches_in_long_posting_lists(spark, many_partitions, configure):
    """A small passage pool makes every posting list long; most pairs just miss the threshold."""
    configure(BROADCAST_BYTES_KEY, 0)
    rng = random.Random(0)
    passages = [make_text(6, n) for n in range(22)]
    texts = [" ".join(rng.sample(passages, rng.randint(11, 13))) for _ in range(700)]
    components = assert_matches_brute_force(
        spark, texts, SimilarityConfig(shingle_words=1)
    )
    assert 300 < len(set(components)) < 690


def test_large_cluster_mixed_with_boilerplate_matches_brute_force(
    spark, many_partitions
):
    rng = random.Random(1)
    original = make_words(150, "original")

    def make_variant(variant_id):
        changed_positions = set(rng.sample(range(150), rng.randint(1, 5)))
        return " ".join(
            f"x{variant_id}" if n in changed_positions else word
            for n, word in enumerate(original)
        )

    texts = [make_variant(n) for n in range(400)]
    texts += [
        f"{make_text(80, 'footer')} {make_text(rng.randint(8, 40), n)}"
        for n in range(400)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = make_text(100)
    records = [(5, text), (5, text), (9, f"{text} end"), (None, text)]
    records += [(1, None), (2, None), (3, "a")]
    docs = with_clashing_columns(make_documents(spark, records))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_rows(deduplicated) == collect_rows(
        docs.distinct().filter("doc_id IS DISTINCT FROM 9")
    )


def test_empty_input_returns_no_rows_and_leaves_no_temp_files(spark):
    assert collect_rows(drop_near_duplicates(make_documents(spark, []))) == []
    assert not [
        name
        for name in list_names(spark, get_shared_dir(spark))
        if "duplicates" in name
    ]


def test_sketch_keeps_bottom_k_hashes_and_estimates_similarity_from_union(spark):
    config = SimilarityConfig()
    docs = make_documents(spark, [make_text(500)])
    summary, hashes = docs.select(
        summarize_shingle_set("text", config), hash_shingle_set("text", config)
    ).first()
    assert (
        summary.sketch == sorted(hashes)[:64]
        and summary.n_shingles == len(hashes) == 496
    )
    probabilities = [
        math.comb(64, n_shared) * 0.8**n_shared * 0.2 ** (64 - n_shared)
        for n_shared in range(31)
    ]
    assert sum(probabilities[:30]) < config.miss_chance < sum(probabilities)
    pairs = [(n, [*range(64)], [*range(n), *range(100, 164 - n)]) for n in (29, 30)]
    sketches = create_local_dataframe(
        spark, pairs, "n int, a array<long>, b array<long>"
    )
    assert collect_rows(sketches.filter(may_be_similar("a", "b", config)), "n") == [
        (30,)
    ]
    with pytest.raises(ValueError, match="larger sketch_size"):
        SimilarityConfig(percent=20)


def test_connected_components_of_path_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(2)
    edges = [
        *pairwise(range(-(2**62), -(2**62) + 300)),
        *pairwise(rng.sample(range(1000), 1000)),
    ]
    edges += [(10**6, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 6000), rng.randrange(4000, 6000)) for _ in range(1100)
    ]
    with workspace(spark, "components") as store:
        result = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), store
        )
        expected = {
            node: root for node, root in plain.components(edges).items() if node != root
        }
        assert collect_as_dict(result, "id", "component") == expected
