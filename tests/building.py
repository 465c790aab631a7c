"""Build small test inputs: DataFrames and directories of text files or Parquet tables."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from corate.operators.ratings import materialize_rating_matrix
from corate.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    rows, fields = list(rows), [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type.upper()])
        for index, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ratings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``(user_id, item_id, rating)`` DataFrame with string or integer ids."""
    user_type, item_type = (
        "string" if isinstance(key, str) else "bigint" for key in rows[0][:2]
    )
    return make_df(
        spark, rows, f"user_id {user_type}, item_id {item_type}, rating double"
    )


def make_matrix_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return materialize_rating_matrix(make_ratings_df(spark, rows))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables to a data directory; all other tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_text(folder: Path, *files: list[str]) -> str:
    """Write one text file per list of lines and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for lines in files:
        name = f"file-{len(list(folder.iterdir()))}.txt"
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_output_lines(folder: Path | str) -> list[str]:
    """Read the lines of a Spark output directory, taking its part files in name order."""
    parts = sorted(Path(folder).glob("part-*"))
    return [line for part in parts for line in part.read_text("utf-8").split("\n")[:-1]]
