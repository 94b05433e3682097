"""Row identity and column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescrub.operators.keys import quoted
from tablescrub.session import stored

ROW_ID = "rid"


def with_row_id(df: DataFrame, rid: str = ROW_ID, key: str | None = None) -> DataFrame:
    """Give every row a stable ``rid``.

    With ``key``, that column is the id. Otherwise ids are generated once with
    ``monotonically_increasing_id`` and the table is stored, so that every later action
    sees the same ids (a generated id recomputed after a lost executor could otherwise
    change) and reads only the columns it needs.
    """
    if key is not None:
        return df.withColumn(rid, F.col(quoted(key)).cast("long"))
    if rid in df.columns:
        return df
    return stored(df.withColumn(rid, F.monotonically_increasing_id()), "numbered_rows")


def select_by_role(df: DataFrame, rid: str = ROW_ID) -> dict[str, list[str]]:
    """Split columns into ``numeric``, ``text`` and ``skipped``; the row id is never analysed."""
    roles: dict[str, list[str]] = {"numeric": [], "text": [], "skipped": []}
    for f in df.schema.fields:
        if f.name == rid:
            continue
        if isinstance(f.dataType, T.NumericType):
            roles["numeric"].append(f.name)
        elif isinstance(f.dataType, T.StringType):
            roles["text"].append(f.name)
        else:
            roles["skipped"].append(f.name)
    return roles
