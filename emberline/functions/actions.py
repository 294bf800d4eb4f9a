"""Action columns packed into one ordered list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.text import NONBLANK_PATTERN


def collect_actions(*actions: Column) -> Column:
    """The given action values in order, leaving out nulls and values with no
    non-white-space character.  Kept values keep their padding and repeats.
    Never null; an empty list when nothing is kept."""
    if not actions:
        return F.array().cast("array<string>")
    packed = F.array(*[a.cast("string") for a in actions])
    return F.filter(packed, lambda x: F.coalesce(x.rlike(NONBLANK_PATTERN), F.lit(False)))
