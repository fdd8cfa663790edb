"""Column expressions for vertex ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    greatest,
    least,
    substring_index,
    when,
)


def ordered_pair(left: Column | str, right: Column | str) -> tuple[Column, Column]:
    """Return an undirected pair in canonical order as ``src`` (the smaller) and ``dst``. Both must be non-null."""
    return least(left, right).alias("src"), greatest(left, right).alias("dst")


def explode_endpoints() -> Column:
    """Explode an edge into one ``id`` row per endpoint; a self-loop yields a single row."""
    return expr("explode(IF(src = dst, array(src), array(src, dst))) AS id")


def typed_id(
    vertex_type: Column, number: Column, prefixes: Mapping[str, str]
) -> Column:
    """Build an id such as ``S:17`` that is unique across vertex types, or null if the type has no prefix."""
    prefix = coalesce(
        *(when(vertex_type == name, f"{letter}:") for name, letter in prefixes.items())
    )
    return concat(prefix, number.cast("string"))


def extract_id_number(vertex_id: Column | str) -> Column:
    """Extract the numeric part of a ``typed_id``."""
    return substring_index(vertex_id, ":", -1).cast("bigint")
