"""Null-safe, field-by-field comparison of two versions of a row."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_field_differs(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return whether the struct columns ``left`` and ``right`` differ in any of ``fields``."""
    return F.expr(
        " OR ".join(
            f"{left}.{field} IS DISTINCT FROM {right}.{field}" for field in fields
        )
    )


def differing_field_names(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the sorted, comma-separated names of the fields that differ between two struct columns."""
    diff_exprs = ", ".join(
        f"IF({left}.{field} <=> {right}.{field}, NULL, '{field}')"
        for field in sorted(fields)
    )
    return F.expr(f"concat_ws(',', {diff_exprs})")
