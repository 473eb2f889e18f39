"""Dense 1-based positions over a total order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted (``orderBy``), each row
is tagged with ``monotonically_increasing_id`` (partition index in the high
bits, row index within the partition in the low bits, so it follows the
sort), the tagged rows are kept as a table in the shared folder, and a
per-partition row count (one row per partition, so tiny and safe to
broadcast) turns the tag into a dense position.

The order must be total (end it with a unique key); then the positions do
not depend on partitioning, and a recomputation after a lost executor gives
the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.session import stored

_LOW_BITS = 33


def with_dense_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    offset: Column | int = 0,
) -> DataFrame:
    """Add ``name`` = ``offset`` + 1-based position of each row in ``order``."""
    tagged = stored(df.orderBy(*order).withColumn("_tag", F.monotonically_increasing_id()), "positions")
    part = F.shiftright(F.col("_tag"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    local = F.col("_tag") - F.shiftleft(F.col("_part"), _LOW_BITS)
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(name, (off + F.col("_start") + local + F.lit(1)).cast("long"))
        .drop("_tag", "_part", "_start")
    )

