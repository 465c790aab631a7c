"""Schemas and reader for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"

SCHEMAS = {
    "ratings": (
        "rating_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE,"
        " rated_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "movies": (
        "item_id BIGINT, title STRING, release_year INT, genres ARRAY<STRING>, available BOOLEAN"
    ),
    "viewers": "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING",
    "list_requests": "request_id BIGINT, user_id BIGINT, list_size INT, requested_at TIMESTAMP",
    "retractions": "retraction_id BIGINT, user_id BIGINT, item_id BIGINT, requested_at TIMESTAMP",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_quantity DOUBLE",
    "rating_dumps": "line_id BIGINT, file_name STRING, layout STRING, line STRING",
    "rating_lines": _LINES_SCHEMA,
    "history_lines": _LINES_SCHEMA,
    "matrix_lines": _LINES_SCHEMA,
    "contribution_lines": _LINES_SCHEMA,
    "prediction_lines": _LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
