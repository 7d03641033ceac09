"""Column functions over whole texts, and small helpers shared by the operators.

A column function here takes a text column and returns a struct column, so a
caller's own columns never meet the operator's: whatever else a table holds,
and under whatever names, stays as it is.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
          "array<double>": pa.list_(pa.float64())}

#: Rows up to which a side of a join may be broadcast once they are counted.
BROADCAST_ROWS = 100_000


def struct_column(fields: str, batch: Callable[..., list], *columns: Column | str) -> Column:
    """Apply ``batch`` (Arrow arrays in, one sequence per field out) to
    ``columns``.  ``fields`` is a list such as ``"n long, label string"``."""
    names, types = zip(*(f.strip().split(" ") for f in fields.split(",")), strict=True)

    def call(*arrays: pa.Array) -> pa.Array:
        out = [pa.array(v, _ARROW[t]) for v, t in zip(batch(*arrays), types, strict=True)]
        return pa.StructArray.from_arrays(out, names=list(names))

    udf = F.arrow_udf(call, fields)
    # Python runs once per row: a filter on the result must not repeat the call.
    return udf.asNondeterministic()(*columns)


def text_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def small_side(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast when its counted rows allow it; otherwise the
    join shuffles both sides, with the same result."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df
