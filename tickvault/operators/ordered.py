"""Order-dependent building blocks that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one
task; a market or asset holding a third of the feed would then run alone.  The
helpers here deal the rows into ranges of near-equal size by ``(key, order)``,
whatever the spacing of the order values, and write them with their range's
number to the shared folder, so that no recomputation can move a boundary.  Each
``(key, range)`` is summarised by an aggregate.  Only a key that spans several
ranges carries anything from one to the next, and every boundary cuts at most
one key: what is carried has no more rows than there are ranges, so it is
broadcast.  A final window runs per ``(key, range)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.session import fresh_dir


def in_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows, staged in ranges of ``columns`` with the range's number ``_b``."""
    path = fresh_dir(df.sparkSession, "ordered")
    ranged = df.repartitionByRange(*columns).withColumn("_b", F.spark_partition_id())
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def carry_value(df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str, direction: str = "last") -> DataFrame:
    """Per row, the last non-null ``value`` at or before it (``direction="last"``),
    strictly before it (``"before"``) or the first non-null ``value`` strictly
    after it (``"next"``), within ``keys`` in ``order``.  ``order`` must be
    unique within a key.
    """
    return carry_values(df, keys, order, [(value, out, direction)])


def carry_values(df: DataFrame, keys: Sequence[str], order: str, specs: Sequence[tuple[Column, str, str]]) -> DataFrame:
    """Several :func:`carry_value` results in one pass for all ``(value, out, direction)`` specs."""
    if any(direction not in ("last", "before", "next") for _, _, direction in specs):
        raise ValueError("direction must be 'last', 'before' or 'next'")
    keys = list(keys)
    staged = in_ranges(df.select("*", *[value.alias(f"_v{i}") for i, (value, _, _) in enumerate(specs)]), [*keys, order])

    back = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    rows = Window.partitionBy(*keys, "_b").orderBy(order)
    # A frame that reaches to the end is scanned anew for every row; read backwards it only grows.
    ahead = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys, "_b").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    edges, carried, outs = [], [], []
    for i, (_, out, direction) in enumerate(specs):
        value, edge = F.col(f"_v{i}"), F.col(f"_e{i}")
        at = F.when(value.isNotNull(), F.col(order))
        if direction == "next":
            edges.append(F.min_by(value, at).alias(f"_e{i}"))
            carried.append(F.last(edge, ignorenulls=True).over(ahead).alias(f"_c{i}"))
            near = F.last(value, ignorenulls=True).over(later)
        else:
            edges.append(F.max_by(value, at).alias(f"_e{i}"))
            carried.append(F.last(edge, ignorenulls=True).over(back).alias(f"_c{i}"))
            near = F.last(value, ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0 if direction == "last" else -1))
        outs.append(F.coalesce(near, F.col(f"_c{i}")).alias(out))
    across = staged.groupBy(*keys, "_b").agg(*edges).select(*keys, "_b", *carried)
    across = across.where(reduce(Column.__or__, [F.col(f"_c{i}").isNotNull() for i in range(len(specs))]))
    joined = staged.join(F.broadcast(across), [*keys, "_b"], "left")
    return joined.select(*df.columns, *outs)


def number_rows(df: DataFrame, group_keys: Sequence[str], order_cols: Sequence[str], out: str = "rank") -> DataFrame:
    """Dense 1-based row numbers within ``group_keys`` in ``order_cols`` order.

    Every range numbers its own rows and adds the number of its group's rows in
    earlier ranges, so no single task sees a whole group.
    """
    group_keys = list(group_keys)
    staged = in_ranges(df, [*group_keys, *order_cols])
    earlier = Window.partitionBy(*group_keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = staged.groupBy(*group_keys, "_b").count()
    offsets = counts.select(*group_keys, "_b", F.sum("count").over(earlier).alias("_off")).where("_off > 0")
    joined = staged.join(F.broadcast(offsets), [*group_keys, "_b"], "left")
    own = F.row_number().over(Window.partitionBy(*group_keys, "_b").orderBy(*order_cols))
    return joined.select(*df.columns, (F.coalesce("_off", F.lit(0)) + own).alias(out))
