"""Wide-to-long reshaping with Spark's ``stack`` generator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack_columns(names: Sequence[str], columns: Sequence[Sequence[str]], out: Sequence[str]) -> Column:
    """One output row per name: ``(name, *columns[i])`` labelled ``out``.

    Used after aggregating, so shuffles carry one wide row per group and the
    long form is produced locally.
    """
    parts = []
    for name, cols in zip(names, columns):
        parts.append(f"'{name}'")
        parts.extend(f"`{c}`" for c in cols)
    return F.expr(f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(out)})")
