"""Split text columns into rows of numbered lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbell.functions.text import split_lines


def explode_lines(df: DataFrame, text_column: str, *keep_columns: str) -> DataFrame:
    """Explode ``text_column`` into one row per line, with ``keep_columns``, a 1-based ``line_no`` and ``line``."""
    lines = df.select(
        *keep_columns, F.posexplode(split_lines(text_column)).alias("index", "line")
    )
    return lines.select(*keep_columns, (F.col("index") + 1).alias("line_no"), "line")
