"""Distributed ranks and running totals for tables or groups too large for one task.

A plain window function shuffles an entire group to one task. Here rows are range-partitioned by
their sort order, numbered or summed within each partition, and offset by the totals of the
preceding partitions. The partitioned data is checkpointed because its sampled range boundaries
must not change between computing the offsets and applying them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlens.runtime import materialize

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


def with_rank(
    df: DataFrame, order: Sequence[Column | str], name: str = "rank"
) -> DataFrame:
    """Add a one-based row number. End ``order`` with a unique key to break ties deterministically."""
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() & {_ROW_MASK} AS _row",
        )
    )
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    first_rank = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return partitioned.withColumn(name, F.expr(f"{first_rank} + _row")).drop(
        "_slice", "_row"
    )


def top_n_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_rows.selectExpr("int(monotonically_increasing_id() + 1) AS place", "*")


def running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` columns for each amount within each group.

    Sums accumulate row by row, so ``order`` must be unique within a group, and the running
    total of a constant 1 is a rank. Rows with a null group key are dropped.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*by, "_slice"]
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *partition_keys,
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amounts
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ],
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(offsets, partition_keys)
    for name, amount in amounts.items():
        # Cast back: sum widens a decimal to precision 38, and adding two loses a digit of scale.
        dtype = partitioned.select(amount).schema[0].dataType
        offset = F.coalesce(f"_before_{name}", F.lit(0)).cast(dtype)
        joined = joined.withColumns(
            {
                f"running_{name}": (
                    offset + F.sum(amount).over(running_window).cast(dtype)
                ).cast(dtype),
                f"total_{name}": F.col(f"total_{name}").cast(dtype),
            }
        )
    return joined.drop("_slice", *[f"_before_{name}" for name in amounts])


def with_group_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str = "rank"
) -> DataFrame:
    """Add a one-based row number within each group, scaling to groups of any size."""
    ranked = running_totals(df, by, order, rows=F.lit(1).cast("long"))
    return ranked.withColumnRenamed("running_rows", name).drop("total_rows")
