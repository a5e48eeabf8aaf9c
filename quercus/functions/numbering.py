"""Dense 1-based row numbers in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Instead the rows
are range-partitioned and sorted, each row gets ``monotonically_increasing_id`` (partition
index in the upper bits, position in the partition in the lower 33), the result is written
once so both uses see the same partitioning, and a tiny per-partition count table supplies
the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quercus.sources.storage import new_scratch_path


def dense_number(df: DataFrame, order_cols: Sequence[str], name: str = "line_no",
                 restart_by: Sequence[str] = (), number_type: str = "int") -> DataFrame:
    """Add ``name``: the 1-based rank of each row under ``order_cols`` (which must be unique).

    With ``restart_by``, numbering restarts at 1 for each value of those columns; they are
    placed first in the sort order.
    """
    spark = df.sparkSession
    keys = list(restart_by) + list(order_cols)
    staged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    path = new_scratch_path(spark, "numbering")
    staged.write.parquet(path)
    staged = spark.read.parquet(path).withColumn("_pid", F.shiftright("_mid", 33))
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    numbered = staged.join(F.broadcast(offsets), "_pid").withColumn(
        "_rank", F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid"), 33)) + F.lit(1)
    )
    if restart_by:
        firsts = numbered.groupBy(*restart_by).agg(F.min("_rank").alias("_first"))
        numbered = numbered.join(firsts, list(restart_by)).withColumn(
            "_rank", F.col("_rank") - F.col("_first") + F.lit(1)
        ).drop("_first")
    return numbered.withColumn(name, F.col("_rank").cast(number_type)).drop("_mid", "_pid", "_cnt", "_off", "_rank")
