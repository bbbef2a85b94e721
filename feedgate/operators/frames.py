"""Small helpers for reshaping one-row aggregates into report rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_rows(
    one_row: DataFrame,
    label_col: str,
    labels: Sequence[str],
    value_cols: Sequence[Sequence[str]],
    names: Sequence[str],
    keep_ordinal: bool = False,
) -> DataFrame:
    """Turn a one-row frame into ``len(labels)`` rows, in the order given.

    Row i holds ``labels[i]`` in ``label_col`` and the columns ``value_cols[i]``
    of the input under ``names``. Done with ``stack`` in one projection, so the
    input is aggregated once however many rows come out. With ``keep_ordinal``
    the rows keep an ``_ordinal`` column and are left unsorted, for callers
    that combine several stacks and sort once.
    """
    width = len(names)
    parts = []
    for i, (label, cols) in enumerate(zip(labels, value_cols)):
        if len(cols) != width:
            raise ValueError("every label needs one value per output name")
        literal = "'" + label.replace("'", "\\'") + "'"
        parts.append(", ".join([str(i), literal] + [f"`{c}`" for c in cols]))
    out_cols = ", ".join(["_ordinal", label_col, *names])
    stacked = one_row.selectExpr(f"stack({len(labels)}, {', '.join(parts)}) AS ({out_cols})")
    if keep_ordinal:
        return stacked
    return stacked.orderBy("_ordinal").drop("_ordinal")


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row, without a join.

    The frames are stacked (missing columns NULL) and folded with ``max``,
    which keeps each frame's value, NULLs included. A union and a tiny
    aggregate, so no Cartesian product appears in the plan.
    """
    stacked = one_row_frames[0]
    for frame in one_row_frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    columns = [c for frame in one_row_frames for c in frame.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
