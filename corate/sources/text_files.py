"""Read and write directories of text files in the layouts of :mod:`corate.sources.layouts`.

Readers return string ids and drop malformed lines. Writers accept ids of any type, and fail if the
directory exists or an id contains a separator. ``check_ids=False`` skips id validation, for ids
that have just been read from such files. ``compression`` is a codec of Spark's text writer,
such as ``gzip``; readers infer it from the file extension.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.functions.text import validate_id
from corate.operators.histories import user_histories
from corate.operators.ranking import order_recommendations
from corate.scale.lookup import lookup_join
from corate.scale.numbering import number_runs
from corate.scale.scratch import scratch_path
from corate.sources import layouts

BadLineMode = Literal["drop", "fail"]

_ID_COLUMNS = ("user_id", "item_id", "item_a", "item_b")
_BYTE_ORDER_MARK = "\ufeff"


def escape_leading_bom() -> Column:
    """Escape a leading byte order mark (BOM) in ``line`` by prepending a space.

    Hadoop strips a BOM at the start of a file, but in an id it is data and must be preserved.
    """
    line = F.col("line")
    needs_escape = F.ltrim(line).startswith(_BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(" "), line)).otherwise(line)


def _unescape_leading_bom() -> Column:
    raw_line = F.col("value")
    is_escaped = raw_line.startswith(" ") & F.ltrim(raw_line).startswith(
        _BYTE_ORDER_MARK
    )
    return (
        F.when(is_escaped, F.substr(raw_line, F.lit(2)))
        .otherwise(raw_line)
        .alias("line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a file or directory as ``(file_name, line)``."""
    return spark.read.text(path).select("_metadata.file_name", _unescape_leading_bom())


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive in a directory, with the schema of :func:`read_lines`."""
    return spark.readStream.text(folder).select(
        "_metadata.file_name", _unescape_leading_bom()
    )


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(file_name, line, line_no)``, numbering from 1 across the files in name order."""
    lines = spark.read.text(folder).select(
        "_metadata.file_name", "_metadata.file_block_start", _unescape_leading_bom()
    )
    return number_runs(lines, ["file_name", "file_block_start"], "line_no").drop(
        "file_block_start"
    )


def write_lines(
    lines: DataFrame, folder: str | None = None, compression: str | None = None
) -> str:
    """Write the ``line`` column to a new directory (scratch by default) and return its path."""
    folder = folder or scratch_path(lines.sparkSession, "lines")
    lines.select(escape_leading_bom()).write.mode("errorifexists").text(
        folder, compression
    )
    return folder


def roundtrip_through_files(lines: DataFrame) -> DataFrame:
    """Write archived ``(file_name, line)`` rows as text and read them back, keeping file names.

    A file name may not be path-safe, so the output is partitioned by a hash of the name.
    """
    spark = lines.sparkSession
    name_hash = F.sha2("file_name", 256).alias("archived")
    folder = scratch_path(spark, "lines")
    lines.select(name_hash, escape_leading_bom()).write.partitionBy("archived").text(
        folder
    )
    hash_from_path = F.regexp_extract(
        "_metadata.file_path", r"archived=(\w+)/[^/]*$", 1
    ).alias("archived")
    reloaded = spark.read.text(folder, recursiveFileLookup=True).select(
        hash_from_path, _unescape_leading_bom()
    )
    file_names = lines.select(name_hash, "file_name").distinct()
    return lookup_join(reloaded, file_names, "archived").select("file_name", "line")


def parse_ratings(
    lines: DataFrame, on_bad: BadLineMode = "drop", separator: str = ","
) -> DataFrame:
    """Parse lines into ``(user_id, item_id, rating)``, dropping or failing on malformed ones."""
    if on_bad not in ("drop", "fail"):
        raise ValueError(f"on_bad must be 'drop' or 'fail', not {on_bad!r}")
    is_valid = F.col("reason").isNull()
    if on_bad == "fail":
        error_message = F.format_string("Bad rating line (%s): %s", "reason", "line")
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    parsed = layouts.parse_rating_lines(lines, separator)
    return parsed.filter(is_valid).select("user_id", "item_id", "rating")


def read_ratings(
    spark: SparkSession, path: str, on_bad: BadLineMode = "drop"
) -> DataFrame:
    """Read ``user,item,rating`` files."""
    return parse_ratings(read_lines(spark, path), on_bad)


def import_ratings(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read a rating dump with a custom separator, such as a tab or ``::``, dropping timestamps."""
    return parse_ratings(read_lines(spark, path), separator=separator)


def read_history_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read histories as ``(user_id, item_id, rating)`` with no shuffle; bad ratings become null."""
    entries = layouts.parse_history_lines(read_lines(spark, path))
    return entries.select("user_id", "item_id", "rating")


def read_histories(spark: SparkSession, path: str) -> DataFrame:
    """Group :func:`read_history_entries` into one ``(user_id, history)`` row per user."""
    return user_histories(read_history_entries(spark, path))


def read_cooccurrence(spark: SparkSession, path: str) -> DataFrame:
    """Read co-occurrence matrix files as ``(item_a, item_b, cooc)``, one row per valid line."""
    return layouts.COOCCURRENCE.rows(read_lines(spark, path))


def read_contributions(spark: SparkSession, path: str) -> DataFrame:
    """Read contribution files as ``(user_id, item_id, weighted, cooc)``."""
    return layouts.CONTRIBUTIONS.rows(read_lines(spark, path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read prediction or top-k files as ``(user_id, item_id, score)``."""
    return layouts.PREDICTIONS.rows(read_lines(spark, path))


def _write(
    df: DataFrame,
    layout: layouts.Layout,
    folder: str,
    check_ids: bool,
    compression: str | None = None,
) -> None:
    if check_ids:
        id_columns = [name for name in layout.fields if name in _ID_COLUMNS]
        df = df.withColumns({name: validate_id(F.col(name)) for name in id_columns})
    write_lines(df.select(layout.line()), folder, compression)


def write_histories(histories: DataFrame, folder: str) -> None:
    """Write ``(user_id, history)`` rows, one per line."""
    entries = F.transform(
        "history",
        lambda entry: F.concat_ws(
            ":", validate_id(entry.item_id), entry.rating.cast("string")
        ),
    )
    line = F.concat_ws("\t", validate_id(F.col("user_id")), F.array_join(entries, ","))
    write_lines(histories.select(line.alias("line")), folder)


def write_cooccurrence(
    cooccurrence: DataFrame,
    folder: str,
    check_ids: bool = True,
    compression: str | None = None,
) -> None:
    """Write a co-occurrence matrix, one entry per line."""
    _write(cooccurrence, layouts.COOCCURRENCE, folder, check_ids, compression)


def write_contributions(
    contributions: DataFrame,
    folder: str,
    check_ids: bool = True,
    compression: str | None = None,
) -> None:
    """Write contributions, one per line."""
    _write(contributions, layouts.CONTRIBUTIONS, folder, check_ids, compression)


def write_predictions(
    predictions: DataFrame,
    folder: str,
    check_ids: bool = True,
    compression: str | None = None,
) -> None:
    """Write predictions, one per line."""
    _write(predictions, layouts.PREDICTIONS, folder, check_ids, compression)


def write_recommendations(
    recommendations: DataFrame, folder: str, check_ids: bool = True
) -> None:
    """Write recommendations sorted by user, lowest-ranked first, across files in name order."""
    _write(
        order_recommendations(recommendations), layouts.PREDICTIONS, folder, check_ids
    )
