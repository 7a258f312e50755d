"""Column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a lambda of ``transform`` or ``filter`` may be inlined
    there by the optimiser and then computed again for every element.
    """
    return F.transform(F.array(value), body)[0]
