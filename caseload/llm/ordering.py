"""Global ordering without shuffling a whole table, or all rows of one key, to a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.llm.columns import get_shuffle_partitions
from caseload.sources import scratch


def with_running_sums(
    df: DataFrame, order_by: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add inclusive running sums of integer expressions. `order_by` must define a total order.

    Rows are range-partitioned and summed within each partition, then offset by the total of all
    preceding partitions. Range boundaries come from sampling, so the partitioned data is
    materialized to give every consumer the same partitions.
    """
    partitioned = df.repartitionByRange(get_shuffle_partitions(df), *order_by)
    partitioned = scratch.materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )
    # There is one row per partition, which keeps both this global window and the broadcast small.
    offsets = totals.select(
        "_range",
        *(
            (F.sum(name).over(Window.orderBy("_range")) - F.col(name)).alias(
                f"_before_{name}"
            )
            for name in sums
        ),
    )
    window = Window.partitionBy("_range").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_sums = partitioned.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sums.items()}
    )
    return local_sums.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        *((F.col(name) + F.col(f"_before_{name}")).alias(name) for name in sums),
    )
