"""Merge deliveries of raw ratings into a folder of history files."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.operators.histories import history_lines
from corate.plans.text_stages import parse_storable_ratings
from corate.scale.filesystem import (
    exists,
    publish_small_file,
    published_folder,
    read_small_file,
)
from corate.sources import layouts
from corate.sources.text_files import read_lines, write_lines

# Manifest of the deliveries merged into a folder. Readers skip files with a leading underscore.
LEDGER = "_deliveries.json"


def merge_histories(
    spark: SparkSession,
    histories_dir: str,
    ratings_dir: str,
    output_dir: str,
    delivery_id: str | None = None,
) -> None:
    """Merge existing histories and a delivery of ratings into a new folder, one line per user.

    The merge is idempotent: rerunning a completed merge is a no-op, and histories that already
    contain the delivery are only copied. ``delivery_id`` identifies the delivery and defaults to a
    checksum of its lines, independent of file layout and line order. The output folder and its
    manifest are published atomically.
    """
    histories, delivery = (
        read_lines(spark, folder) for folder in (histories_dir, ratings_dir)
    )
    delivery_id = delivery_id or _compute_checksum(delivery)
    merged_ids = _read_manifest(spark, histories_dir).get("deliveries", [])
    manifest = {
        "source": _compute_checksum(histories),
        "deliveries": sorted({*merged_ids, delivery_id}),
    }
    if _read_manifest(spark, output_dir) == manifest:
        return
    existing_entries = layouts.parse_history_lines(histories, strict=True)
    entries = layouts.filter_storable_ids(existing_entries).filter(
        F.col("rating").isNotNull()
    )
    if delivery_id not in merged_ids:
        entries = entries.unionByName(
            parse_storable_ratings(delivery), allowMissingColumns=True
        )
    with published_folder(spark, output_dir) as staging_dir:
        write_lines(history_lines(entries), staging_dir)
        publish_small_file(spark, f"{staging_dir}/{LEDGER}", json.dumps(manifest))


def describe_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(user_id, entries, history)`` per history line, with entries sorted as strings."""
    return layouts.split_history_lines(read_lines(spark, folder)).select(
        "user_id",
        F.size("entries").cast("bigint").alias("entries"),
        F.array_join(F.sort_array("entries"), ",").alias("history"),
    )


def _compute_checksum(lines: DataFrame) -> str:
    hash_sum = F.sum(F.xxhash64("line").cast("decimal(38,0)"))
    return "{}:{}".format(*lines.agg(F.count("*"), hash_sum).first())


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    path = f"{folder}/{LEDGER}"
    return json.loads(read_small_file(spark, path)) if exists(spark, path) else {}
