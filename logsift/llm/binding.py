"""Names for intermediate values inside one column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it.

    Without this, an expression that a lambda function mentions runs again for
    every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
