"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Without this binding, an expression referenced inside a ``transform`` or ``filter`` lambda is
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
