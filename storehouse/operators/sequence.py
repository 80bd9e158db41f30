"""Numbering rows within groups without putting a group in one task.

``Window.partitionBy(group)`` sends every row of a group to one task, so a
group holding a large share of the rows (a business account placing a third
of all orders) becomes one straggler.  ``sequence_within_groups`` computes the
same ``row_number`` and previous-row values from a global numbering in
(group, order) sequence, which is range-partitioned and therefore splits a hot
group across tasks:

* the position of a row minus the first position of its group, plus one, is
  its number within the group (the first positions are a partial ``min``);
* the previous row in the group is the row at position - 1 when it belongs to
  the same group (an equi-join on the unique position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storehouse.operators.keys import assign_ids


def sequence_within_groups(df: DataFrame, group: str, order: Sequence[str],
                           carry: Sequence[str] = (), number_col: str = "row_number",
                           prefix: str = "previous_") -> DataFrame:
    """Add ``number_col`` (1, 2, ... within ``group`` by ``order``) and the previous row's
    ``carry`` columns as ``<prefix><column>`` (NULL for a group's first row).

    ``order`` must make rows unique within a group (include a key).
    """
    numbered = assign_ids(df, [group, *order], id_col="__pos")
    firsts = numbered.groupBy(group).agg(F.min("__pos").alias("__first"))
    previous = numbered.select(
        (F.col("__pos") + 1).alias("__pos"),
        F.col(group).alias("__prev_group"),
        *[F.col(c).alias(f"__prev_{c}") for c in carry])
    with_first = numbered.join(firsts, group, "inner")
    joined = with_first.join(previous, "__pos", "left")
    same = F.col("__prev_group") == F.col(group)
    out = joined.select(
        *df.columns,
        (F.col("__pos") - F.col("__first") + 1).alias(number_col),
        *[F.when(same, F.col(f"__prev_{c}")).alias(f"{prefix}{c}") for c in carry])
    return out
