"""Missing-value tokens and blank tests."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.schemas import NULL_TOKENS


def is_missing(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the text is null or exactly one of the missing-value tokens.

    The comparison is exact: nothing is trimmed or case-folded, so ``' NA'`` or
    ``'na'`` are real values.
    """
    return c.isNull() | c.isin(list(tokens))


def null_if_token(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The text itself, or null when it is a missing-value token."""
    return F.when(~c.isin(list(tokens)), c)


# A Unicode-aware "has a non-white-space character" test.
NONBLANK_PATTERN = r"(?U)\S"


def nonblank(c: Column) -> Column:
    """True when the text holds at least one non-white-space character."""
    return c.rlike(NONBLANK_PATTERN)


def numeric_key(c: Column) -> Column:
    """A key of ASCII digits as its number, without the spaces around it and
    leading zeros (' 007' and '7' are both '7'); any other text unchanged."""
    number = F.regexp_extract(c, r"^ *0*([0-9]+?) *\z", 1)
    return F.when(number != "", number).otherwise(c)
