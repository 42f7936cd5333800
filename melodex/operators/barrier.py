"""Computing derived columns once, above any filter on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def derive_once(df: DataFrame, keep: list[str], derived: list[Column]) -> DataFrame:
    """``df``'s ``keep`` columns plus ``derived`` (aliased Columns), computed in one projection.

    The derived columns come out of a one-row generator. The optimizer moves
    a filter on plain projected columns below the projection and substitutes
    each expression into the predicate, so an expensive expression (parsing,
    regular expressions) runs again for every predicate that mentions it;
    filters on a generator's output stay above it instead.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*derived))))
