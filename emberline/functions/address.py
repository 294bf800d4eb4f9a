"""Address parts: block number, street and the intersection flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERSECTION_FLAG = "INTERSEC"
ASCII_DIGITS = r"^[0-9]+\z"


def split_address(address: Column) -> dict[str, Column]:
    """Split an address into ``address``, ``block``, ``street`` and
    ``intersection_directions``.

    A null address becomes ''.  An address holding '/' is an intersection:
    block '', street the whole address, flag 'INTERSEC'.  Otherwise the text is
    cut at the first ASCII space; when the part before it is non-empty and all
    ASCII digits it is the block and the rest is the street, else the block is
    '' and the street is the whole address.  Nothing is trimmed.
    """
    a = F.coalesce(address, F.lit(""))
    is_intersection = a.contains("/")
    parts = F.split(a, " ", 2)
    head = F.get(parts, 0)
    rest = F.get(parts, 1)
    numbered = rest.isNotNull() & head.rlike(ASCII_DIGITS)
    block = F.when(~is_intersection & numbered, head).otherwise(F.lit(""))
    street = F.when(~is_intersection & numbered, rest).otherwise(a)
    flag = F.when(is_intersection, F.lit(INTERSECTION_FLAG)).otherwise(F.lit(None).cast("string"))
    return {"address": a, "block": block, "street": street, "intersection_directions": flag}
