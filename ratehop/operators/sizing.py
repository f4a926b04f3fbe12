"""Size checks that decide whether one side of a join may be broadcast.

A side is broadcast only when its measured size, the length of every text included, fits
under the session's ``spark.sql.autoBroadcastJoinThreshold`` (a threshold of -1 turns
broadcasting off). The decision therefore holds however the data grows; beyond the
limit the callers fall back to shuffle joins.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes (0 when broadcasting is turned off)."""
    raw = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")).strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", raw)
    if not m:
        return 0
    value = int(m.group(1)) * _UNITS.get(m.group(2), 1)
    return max(value, 0)


def _width(dtype: T.DataType) -> int:
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return 20  # the fixed part; see measured_bytes for the text itself
    if isinstance(dtype, T.ArrayType):
        return 8 + 4 * _width(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return sum(_width(f.dataType) for f in dtype.fields)
    if isinstance(dtype, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dtype, (T.ShortType,)):
        return 2
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    """Estimated bytes per row, from the schema (strings count 20 bytes), plus row overhead."""
    return 8 + sum(_width(f.dataType) for f in df.schema.fields)


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all rows: their fixed width and the measured length of text, binary and array values."""
    sizes = [F.lit(estimated_row_bytes(df))]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(f.name), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(f.name)), F.lit(0)))
    return int(df.agg(F.sum(functools.reduce(lambda a, b: a + b, sizes).cast("bigint"))).first()[0] or 0)


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """True when ``df`` fits under the broadcast limit.

    Its size is measured, unless ``rows`` gives the row count of a frame of fixed-width columns.
    """
    limit = broadcast_limit_bytes(df.sparkSession)
    if limit <= 0:
        return False
    return (measured_bytes(df) if rows is None else rows * estimated_row_bytes(df)) <= limit
