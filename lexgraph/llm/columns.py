"""Column functions written over Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def arrow_function(sql_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Make a function of Arrow arrays a function of columns that returns ``sql_type``.

    Spark runs it once for each row, also where several later steps use its result.
    """

    def decorate(function: Callable) -> Callable[..., Column]:
        def call(*columns: Column | str) -> Column:
            return F.arrow_udf(function, sql_type).asNondeterministic()(*columns)

        return call

    return decorate
