"""Rows at given ranks of an order, for many groups at once and however deep the ranks lie."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.tables import stage


def rows_at_ranks(rows: DataFrame, group: str, order: Sequence[Column], wanted: DataFrame) -> DataFrame:
    """The rows of each group whose rank, from 1, lies in the group's range, with their ``rank``.

    ``wanted`` has the group column, ``low`` and ``high``.  All rows are sorted over
    all tasks, so neither a group with most of the rows nor a late rank fills one of them.
    A group's rows lie one behind the other in a few tasks: counts per task tell where the
    range is, and only the rows there are read again.
    """
    keys = [F.col(group), *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    # The upper bits of the number are the task's.
    ordered = stage(ordered, "ranked").withColumn("_task", F.shiftright("_at", 33))
    runs = ordered.groupBy(group, "_task").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(wanted, group)
    runs = runs.where("_before < high AND _before + _n >= low").drop("_n")
    found = ordered.join(runs, [group, "_task"]).withColumn("rank", F.col("_before") + F.col("_at") - F.col("_first") + 1)
    return found.where("rank BETWEEN low AND high").select(*rows.columns, "rank")
