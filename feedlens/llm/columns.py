"""Columns that an operator doesn't use, kept away from those it makes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHERS = "_others"


def with_others(docs: DataFrame, used: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, for which all columns but ``used`` are one struct, so that none of their names clash with its own.

    The result has the columns of ``docs`` that ``work`` has kept, in their order, then those that it has made. A
    column of ``docs`` with the name of one that it has made is replaced.
    """
    others = [c for c in docs.columns if c not in used]
    packed = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(None).cast("int")
    done = work(docs.select(*used, packed.alias(OTHERS)))
    made = [c for c in done.columns if c not in (*used, OTHERS)]
    replaced = {c.lower() for c in made}
    kept = [F.col(c) if c in used else F.col(f"{OTHERS}.`{c}`") for c in docs.columns
            if c.lower() not in replaced and (c in others or c in done.columns)]
    return done.select(*kept, *made)
