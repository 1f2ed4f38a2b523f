from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from custlens.operators.joins import (
    BROADCAST_BYTES_KEY,
    fits_broadcast,
    lookup_join,
    salted_join,
    partial_broadcast_join,
)
from custlens.plans.segmentation import label_lines
from tests.support import physical_plan, collect_rows


@pytest.fixture
def tables(spark, configure, many_partitions):
    """Return a skewed fact table and a lookup table.

    A third of the fact rows are duplicates with one hot key, and a sixth have a null key.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 500 END AS key"
    facts = spark.range(0, 12_000, numPartitions=24).selectExpr(key_expr)
    return facts, spark.range(400).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(tables, how):
    facts, lookup = tables
    salted = salted_join(facts, lookup, ["key"], how, rows_per_salt=200)
    assert collect_rows(salted) == collect_rows(facts.join(lookup, "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(tables):
    salted = salted_join(*tables, ["key"], "left", rows_per_salt=200)
    key_partitions = salted.select("key", F.spark_partition_id()).collect()
    for hot_key in (0, None):
        assert (
            len(
                {partition_id for key, partition_id in key_partitions if key == hot_key}
            )
            >= 4
        )


def test_lookup_join_broadcasts_only_within_size_threshold(tables, configure):
    facts, lookup = tables
    assert "hashpartitioning" not in physical_plan(lookup_join(facts, lookup, ["key"]))
    configure(BROADCAST_BYTES_KEY, 1000)
    assert "_salt" in physical_plan(lookup_join(facts, lookup, ["key"]))


def test_fits_broadcast_measures_bytes_not_rows(spark, configure):
    configure(BROADCAST_BYTES_KEY, 5000)
    assert fits_broadcast(spark.range(10).selectExpr("array('x') AS codes"))
    assert not fits_broadcast(
        spark.range(10).selectExpr("array(repeat('x', 1000)) AS codes")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1000, 15_000])
def test_partial_broadcast_join_matches_plain_join(
    spark, tables, configure, how, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    facts = tables[0].union(spark.range(500).selectExpr("-1L"))
    lookup = tables[1].union(
        spark.sql("VALUES (0L, NULL), (2L, 'again'), (NULL, 'no key')")
    )
    assert collect_rows(
        partial_broadcast_join(facts, lookup, "key", how)
    ) == collect_rows(facts.join(lookup, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1000, 10**6])
def test_partial_broadcast_join_with_precomputed_counts_matches_plain_join(
    spark, tables, configure, how, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    facts = tables[0]
    lookup = tables[1].union(
        spark.sql("VALUES (0L, NULL), (2L, 'again'), (NULL, 'no key')")
    )
    lookup_with_counts = lookup.join(
        facts.groupBy("key").count(), "key", "left"
    ).fillna(0, "count")
    joined = partial_broadcast_join(
        facts, lookup_with_counts, "key", how, n_facts="count"
    )
    assert collect_rows(joined) == collect_rows(facts.join(lookup, "key", how))


def test_label_lines_does_not_shuffle_lines_of_frequent_customers(spark, configure):
    configure(BROADCAST_BYTES_KEY, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = spark.range(0, 400, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, id % 10, id) AS customer_id", "id DIV 100 AS origin"
    )
    customers = spark.range(1, 400).selectExpr(
        "id AS customer_id", "string(id % 3) AS tier"
    )
    labelled = label_lines(lines, customers, "tier").withColumn(
        "task", F.spark_partition_id()
    )
    rows = labelled.collect()
    assert len(rows) == 360 and all(
        row.tier == str(row.customer_id % 3) for row in rows
    )
    assert all(row.task == row.origin for row in rows if row.customer_id % 2 == 0)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("limit", "value"), [("_FACTS_PER_TASK", 100), ("_LOOKUP_BYTES_PER_TASK", 5000)]
)
def test_partial_broadcast_join_scales_partitions_with_rare_keys_and_avoids_sort(
    spark, configure, monkeypatch, how, limit, value
):
    configure(BROADCAST_BYTES_KEY, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(f"custlens.operators.joins.{limit}", value, raising=False)
    facts = spark.range(4000).toDF("key")
    joined = partial_broadcast_join(
        facts, facts.selectExpr("key", "string(key) AS label"), "key", how
    )
    partition_sizes = [
        size for _, size in collect_rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 200
    assert "Sort" not in physical_plan(joined)
