"""Per-game shot CSV files whose headers differ: columns are matched by header name.

Each file is a few thousand lines at most and is read whole inside a task, so quotes, line breaks inside fields and
any number of columns are handled, in one pass over the folder. Files are never read by column position.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TIDY_CSV_COLUMNS = [
    ("game_id", "bigint"), ("event_id", "bigint"), ("event_type", "string"), ("period", "int"),
    ("time_in_period", "string"), ("time_remaining", "string"), ("team_id", "bigint"), ("x_coord", "double"),
    ("y_coord", "double"), ("shooter_id", "bigint"), ("goalie_id", "bigint"), ("shot_type", "string"),
    ("empty_net", "boolean"), ("zone_code", "string"),
]


def _typed(raw: Column, dtype: str) -> Column:
    raw = F.when(F.length(raw) > 0, raw)
    if dtype == "boolean":
        return F.when(F.lower(raw).isin("true", "1"), F.lit(True)).when(F.lower(raw).isin("false", "0"), F.lit(False))
    if dtype in ("bigint", "int"):
        # Integers may be written with decimals, such as 12.0.
        return raw.try_cast("decimal(38, 6)").try_cast(dtype)
    return raw.try_cast(dtype)


def read_shots_csv(spark: SparkSession, folder: str, columns=TIDY_CSV_COLUMNS, glob: str = "*.csv") -> DataFrame:
    """All rows of all CSV files under ``folder``, typed, matched by header name.

    A column missing from a file is null for its rows; empty fields are null; extra
    columns (such as a leading unnamed index) are dropped.
    """
    names = [name for name, _ in columns]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("value").to_pylist():
                lines = list(csv.DictReader(io.StringIO(text.removeprefix("\ufeff"), newline="")))
                yield pa.RecordBatch.from_arrays([pa.array([line.get(name) for line in lines], pa.string()) for name in names], names)

    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
    texts = files.mapInArrow(rows, ", ".join(f"`{name}` string" for name in names))
    return texts.select(*[_typed(F.col(f"`{name}`"), dtype).alias(name) for name, dtype in columns])
