"""Routing of activity types to the five categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagekit.config import CATEGORY_TYPES, OTHER_CATEGORY


def category_of(event_type: str | Column = "event_type",
                categories: dict[str, tuple[str, ...]] = CATEGORY_TYPES) -> Column:
    """Category of an activity type, by exact text; unknown types are "other"."""
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    expr = None
    for name, types in categories.items():
        cond = t.isin(list(types))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_CATEGORY))
