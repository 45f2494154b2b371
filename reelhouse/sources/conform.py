"""Insert semantics for rows headed into a declared table.

:func:`conform` puts the columns in declared order, casts each to its declared type (ANSI casts,
so an out-of-range value fails the job instead of wrapping), and fills a declared default only
for columns the input does not have at all. An explicit NULL stays NULL, as an insert that names
the column would store it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from .schemas import DECLARED_DEFAULTS, SOURCE_SCHEMAS


def conform(df: DataFrame, table: str, now: dt.datetime | None = None,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """``df`` shaped as table ``table``. ``now`` fills an omitted ``last_update``; the columns
    ``keep`` follow those of the table as they are."""
    defaults = DECLARED_DEFAULTS.get(table, {})
    present = set(df.columns)
    cols = []
    for field in SOURCE_SCHEMAS[table].fields:
        if field.name in present:
            value = F.col(field.name)
        elif field.name in defaults:
            raw = defaults[field.name]
            value = F.lit(Decimal(raw) if isinstance(field.dataType, DecimalType) else raw)
        elif field.name == "last_update" and now is not None:
            value = F.lit(now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc))
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)
