"""Column expressions over the wide monthly sales layout.

Month cells are INT; every sum here is taken in BIGINT so that months of
2147483647 cannot overflow under ANSI arithmetic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.tables import MONTH_COLUMNS


def _cols(columns):
    return [F.col(c) if isinstance(c, str) else c for c in columns]


def strict_total(columns=MONTH_COLUMNS) -> Column:
    """BIGINT sum of the cells; null as soon as one cell is null (plain ``+``)."""
    return reduce(lambda a, b: a + b, [c.cast("bigint") for c in _cols(columns)])


def lenient_total(columns=MONTH_COLUMNS) -> Column:
    """BIGINT sum of the non-null cells; null only when every cell is null."""
    cells = _cols(columns)
    present = reduce(lambda a, b: a + b, [c.isNotNull().cast("int") for c in cells])
    summed = reduce(lambda a, b: a + b, [F.coalesce(c.cast("bigint"), F.lit(0)) for c in cells])
    return F.when(present > 0, summed)


def zero_filled_total(columns=MONTH_COLUMNS) -> Column:
    """BIGINT sum treating null cells as zero."""
    return reduce(lambda a, b: a + b, [F.coalesce(c.cast("bigint"), F.lit(0)) for c in _cols(columns)])


def null_cell_count(columns=MONTH_COLUMNS) -> Column:
    return reduce(lambda a, b: a + b, [c.isNull().cast("int") for c in _cols(columns)])


def any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in _cols(columns)])


def month_array(columns=MONTH_COLUMNS) -> Column:
    """The twelve cells as one array in month order, nulls kept."""
    return F.array(*_cols(columns))


def cells_total_agg(columns=MONTH_COLUMNS) -> Column:
    """Aggregate: BIGINT sum of all cells over the group, nulls skipped, null if all are null."""
    return F.sum(lenient_total(columns))
