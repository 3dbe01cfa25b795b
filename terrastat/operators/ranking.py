"""Positions within groups that never gather a whole group into one task.

A ``row_number`` window over a group sorts all of the group's rows in one task;
when one key holds a large share of the rows (a capital's courses, a dominant
provider) that task holds it all. Here the rows are range-partitioned on the
full sort order instead, so a hot group is split over several partitions. Each
(group, partition) chunk is numbered locally, the chunk sizes are summed in
partition order per group (a table of one row per chunk), and the offsets are
added back.

Two runs of a range partitioning need not cut at the same places, so the chunks are
written once to the shared checkpoint folder and read from there ever after.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.session import shared_dir


def in_chunks(df: DataFrame, keys: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``keys``, with the number of each row's range as
    ``_chunk``: ascending with the keys, and fixed once this returns."""
    shared_dir(df.sparkSession)  # sets a checkpoint folder where a local session has none
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.withColumn("_chunk", F.spark_partition_id()).checkpoint()


def positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str = "position",
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``groups`` in ``order``.

    ``order`` must be a total order within a group (end it with a unique key), so
    positions are deterministic.
    """
    groups = list(groups)
    keys = [*[F.col(g).asc_nulls_first() for g in groups], *order]
    ranged = in_chunks(df, keys, partitions)
    chunk = Window.partitionBy(*groups, "_chunk")
    local = (ranged.withColumn("_local", F.row_number().over(chunk.orderBy(*order)))
             .withColumn("_size", F.count(F.lit(1)).over(chunk)))
    sizes = local.select(*groups, "_chunk", "_size").distinct()
    before = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    same = [local[c].eqNullSafe(offsets[c]) for c in [*groups, "_chunk"]]
    return (local.join(offsets, reduce(and_, same)).drop(*(offsets[c] for c in [*groups, "_chunk"]))
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_chunk", "_local", "_size", "_offset"))
