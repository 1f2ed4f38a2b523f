"""Pack documents into fixed-capacity shards using best-fit decreasing bin packing.

Documents with identical text form a group that always stays in one shard, so a text cannot leak
across a dataset split made by shard. Spark computes and ranks the group sizes, and only their
histogram is collected for packing. The distinct sizes sum to at most the corpus size, so there are
fewer than ``sqrt(2 * bytes)`` of them: under 15 million for 100 TB in the worst case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.bin_packing import (
    Histogram,
    Packing,
    best_fit_decreasing,
    find_balanced_capacity,
)
from custlens.operators.joins import lookup_join
from custlens.operators.ranking import with_rank
from custlens.runtime import materialize


def assign_shards(
    docs: DataFrame, *, capacity: int | None = None, n_shards: int | None = None
) -> DataFrame:
    """Return the shard manifest: ``doc_id, size, text_crc32, shard, slot, digest`` for each row.

    Pass either ``capacity`` in bytes, or ``n_shards`` to use the smallest capacity that fits that
    many shards, which balances their sizes. A group larger than the capacity gets its own shard.
    ``size`` is the text's UTF-8 byte length plus one for a separator. Slots are contiguous from 0,
    in a pseudorandom order determined only by the texts and ids; the same order breaks ties between
    groups of equal size. ``digest`` is the text's SHA-256, as bytes.

    Null text is treated as empty. Duplicate rows and rows with a null id are assigned slots like
    any other. Other columns are ignored, and empty input produces empty output.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    doc_metadata = materialize(
        docs.select("doc_id", *_checksum_columns(), _text_digest())
    )
    group_sizes = doc_metadata.groupBy("digest").agg(F.sum("size").alias("bytes"))
    ranked_groups = with_rank(group_sizes, [F.desc("bytes"), "digest"])
    size_counts = (
        ranked_groups.groupBy("bytes")
        .count()
        .toArrow()
        .sort_by([("bytes", "descending")])
    )
    histogram = Histogram(
        size_counts["bytes"].to_numpy(), size_counts["count"].to_numpy()
    )
    packing = best_fit_decreasing(
        histogram, capacity or find_balanced_capacity(histogram, n_shards)
    )

    shard_lookup = materialize(
        ranked_groups.select("digest", _shard_for_rank(packing, "rank").alias("shard"))
    )
    ranked_docs = with_rank(
        lookup_join(doc_metadata, shard_lookup, ["digest"]),
        ["shard", "digest", "doc_id"],
    )
    shard_offsets = materialize(
        ranked_docs.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    return lookup_join(ranked_docs, shard_offsets, ["shard"]).selectExpr(
        "doc_id", "size", "text_crc32", "shard", "rank - first_rank AS slot", "digest"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write documents to a new directory as Parquet, partitioned by ``shard`` and sorted by slot.

    Large shards are written by multiple tasks. Existing ``shard`` or ``slot`` columns are replaced.
    Rows with the same id and text are treated as interchangeable duplicates.
    """
    docs = docs.drop("shard", "slot")
    keyed_docs = docs.select(
        F.struct("doc_id", _text_digest()).alias("key"), F.struct("*").alias("row")
    )
    assignments = manifest.select(
        F.struct("doc_id", "digest").alias("key"), "shard", "slot"
    )
    assigned_docs = assignments.join(keyed_docs.dropDuplicates(["key"]), "key").select(
        "row.*", "shard", "slot"
    )
    sorted_docs = assigned_docs.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(path)


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _text_digest() -> Column:
    return F.unhex(F.sha2(_text_bytes(), 256)).alias("digest")


def _checksum_columns() -> list[Column]:
    size = F.length(_text_bytes()).cast("long") + 1
    return [size.alias("size"), F.crc32(_text_bytes()).alias("text_crc32")]


def _shard_for_rank(packing: Packing, rank_col: str) -> Column:
    last_ranks = np.array(packing.last_items, np.int64)
    shards = np.array(packing.bins, np.int32)

    def lookup_shards(ranks: pa.Array) -> pa.Array:
        return pa.array(shards[np.searchsorted(last_ranks, ranks.to_numpy())])

    return F.arrow_udf(lookup_shards, "int")(rank_col)
