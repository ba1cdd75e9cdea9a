"""Global positions in a sorted key list, without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task. Here
the keys are range-partitioned and sorted inside each partition; each row's
position is its partition's offset (a running total of the per-partition
counts, one small row per partition) plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from coursecat.operators.pinning import pin

_PART, _MID, _OFFSET, _N = "_part", "_mid", "_offset", "_n"


def with_global_position(df: DataFrame, order: Column, position: str = "position") -> DataFrame:
    """Add a 1-based ``position`` in ``order``; the sort values must be distinct."""
    ranged = df.repartitionByRange(order).sortWithinPartitions(order)
    tagged = pin(ranged.select("*", F.spark_partition_id().alias(_PART),
                                   F.monotonically_increasing_id().alias(_MID)))
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_N))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_N).over(running), F.lit(0)).alias(_OFFSET))
    # One row per partition: bounded by the partition count, so safe to broadcast.
    joined = tagged.join(F.broadcast(offsets), _PART)
    index = F.col(_MID) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    return (joined.withColumn(position, (F.col(_OFFSET) + index + 1).cast("bigint"))
            .drop(_PART, _MID, _OFFSET))


def batch_number(position, size: int) -> Column:
    """Consecutive batches of ``size`` positions numbered from 0; the last may be short."""
    if size <= 0:
        raise ValueError("batch size must be positive")
    pos = F.col(position) if isinstance(position, str) else position
    return F.floor((pos - 1) / F.lit(size)).cast("bigint")
