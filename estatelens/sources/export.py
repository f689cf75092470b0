"""Record export: a report or table as JSON-ready text columns.

Listing exports keep the row id, the run id and the two timestamps typed and
turn every other column into text; nested values become JSON text, and a null
stays a real null rather than the word ``None``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

LISTING_TYPED_COLUMNS = ("id", "job_id", "created_at", "updated_at")


def export_records(df: DataFrame, typed: tuple[str, ...] = LISTING_TYPED_COLUMNS) -> DataFrame:
    """Every column as text except those in ``typed``; column order is kept."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in typed:
            cols.append(c)
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(c).alias(field.name))
        else:
            cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def write_records(df: DataFrame, path: str, typed: tuple[str, ...] = LISTING_TYPED_COLUMNS) -> None:
    """Write the export as JSON lines (one object per row; null members are left out)."""
    export_records(df, typed).write.mode("overwrite").json(path)
