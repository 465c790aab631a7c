"""Validate text files and load them into typed tables, quarantining invalid lines.

``lines`` are ``(file_name, line)`` rows from :func:`corate.sources.text_files.read_lines`.
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corate.functions.numeric import sum_or_zero
from corate.operators.ratings import is_on_scale
from corate.scale.filesystem import validate_output_folders
from corate.scale.lookup import prepare_lookup_join
from corate.scale.scratch import materialize
from corate.sources import layouts
from corate.sources.text_files import parse_ratings, read_lines, write_lines

log = logging.getLogger(__name__)


class FileValidationError(ValueError):
    """Raised when a strict load finds invalid lines.

    ``report`` holds the :func:`build_validation_report` result for all files.
    """

    def __init__(self, report: DataFrame, num_failed: int, example_file: str) -> None:
        super().__init__(
            f"{num_failed} rating file(s) hold bad lines, among them {example_file}"
        )
        self.report = report


def load_ratings(lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Write valid ratings to a table and return it; quarantine invalid lines with their reason."""
    validate_output_folders(lines.sparkSession, table_dir, quarantine_dir)
    layouts.rejected(layouts.parse_rating_lines(lines)).write.parquet(quarantine_dir)
    return materialize(parse_ratings(lines), table_dir)


def build_validation_report(lines: DataFrame) -> DataFrame:
    """Report each rating file's line counts by reject reason and whether it passed validation."""
    reason = F.col("reason")
    return (
        layouts.parse_rating_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(reason == code).alias(code)
                for code in layouts.RATING_REJECT_REASONS
            ),
            F.count_if(reason.isNull()).alias("accepted"),
            F.count_if(reason.isNull() & ~is_on_scale()).alias("out_of_range"),
            F.bool_and(reason.isNull()).alias("passed"),
        )
    )


def load_ratings_strictly(lines: DataFrame, table_dir: str) -> DataFrame:
    """Write all rating lines to a table and return the validation report.

    Raises :class:`FileValidationError` without writing the table if any line is invalid.
    """
    validate_output_folders(lines.sparkSession, table_dir)
    report = materialize(build_validation_report(lines))
    num_failed, example_file = (
        report.filter(~F.col("passed")).agg(F.count("*"), F.min("file_name")).first()
    )
    if num_failed:
        raise FileValidationError(report, num_failed, example_file)
    parse_ratings(lines, on_bad="fail").write.parquet(table_dir)
    return report


def convert_dumps(
    spark: SparkSession, dump_dirs: dict[str, str], output_dir: str
) -> int:
    """Convert rating dumps to ``user,item,rating`` files and return the number of rejected lines.

    ``dump_dirs`` maps a layout, ``tab`` or ``colons``, to its input folder. All lines of any
    other layout are rejected. Fields are trimmed and otherwise copied unchanged.
    """
    validate_output_folders(spark, output_dir)
    parsed = reduce(
        DataFrame.union,
        (
            layouts.parse_rating_lines(
                read_lines(spark, folder), layouts.DUMP_SEPARATORS.get(name)
            )
            for name, folder in dump_dirs.items()
        ),
    )
    is_valid = F.col("reason").isNull() & ~F.concat("user_id", "item_id").contains(",")
    line = F.concat_ws(",", "user_id", "item_id", "rating_text")
    observation = Observation()
    observed = parsed.observe(observation, F.count_if(~is_valid).alias("rejected"))
    write_lines(observed.filter(is_valid).select(line.alias("line")), output_dir)
    num_rejected = observation.get["rejected"]
    log.log(
        logging.WARNING if num_rejected else logging.INFO,
        "Rejected %d dump lines",
        num_rejected,
    )
    return num_rejected


def convert_stage_lines(
    lines: DataFrame,
    layout: layouts.Layout,
    value_col: str,
    table_dir: str,
    quarantine_dir: str,
) -> DataFrame:
    """Load stage file lines with the given layout into a table, quarantining invalid lines.

    Returns ``(file_name, accepted, rejected, total)``, where ``total`` is the sum of ``value_col``.
    """
    validate_output_folders(lines.sparkSession, table_dir, quarantine_dir)
    parsed = layout.parse(lines)
    table = materialize(
        layouts.accepted(parsed).select(*layout.fields, "file_name"), table_dir
    )
    quarantine = materialize(layouts.rejected(parsed), quarantine_dir)
    return (
        table.unionByName(quarantine, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count(value_col).alias("accepted"),
            F.count("reason").alias("rejected"),
            sum_or_zero(F.col(value_col).cast("double")).alias("total"),
        )
    )


def audit_matrix(stored_cells: DataFrame) -> DataFrame:
    """Find cells of a stored matrix that are duplicated, asymmetric or missing a diagonal entry.

    Each cell is grouped with its transpose, so the symmetry check needs no join.
    """
    a, b = F.col("item_a"), F.col("item_b")
    triangles = {"up": a <= b, "down": a >= b}
    pairs = stored_cells.groupBy(
        F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    ).agg(
        *(
            F.max(F.when(condition, F.col("cooc"))).alias(name)
            for name, condition in triangles.items()
        ),
        *(
            (F.count_if(condition) > 1).alias(f"{name}_again")
            for name, condition in triangles.items()
        ),
    )
    pairs = materialize(pairs)
    join_diagonal = prepare_lookup_join(
        pairs.filter("low = high").select("low", F.lit(True))
    )
    for join_key in ("low", "high"):
        pairs = join_diagonal(
            pairs, join_key, how="left", columns=(join_key, f"has_{join_key}")
        )

    def build_cell(*columns: str) -> Column:
        names = ("item_a", "item_b", "cooc", "mirror_cooc", "repeated")
        return F.struct(
            *(F.col(column).alias(name) for column, name in zip(columns, names))
        )

    upper = build_cell("low", "high", "up", "down", "up_again")
    lower = build_cell("high", "low", "down", "up", "down_again")
    cells = F.when(F.col("low") == F.col("high"), F.array(upper)).otherwise(
        F.array(upper, lower)
    )
    return (
        pairs.select(
            F.inline(cells),
            (~F.col("up").eqNullSafe(F.col("down"))).alias("lopsided"),
            (F.col("has_low").isNull() | F.col("has_high").isNull()).alias(
                "no_diagonal"
            ),
        )
        .filter(F.col("cooc").isNotNull())
        .filter(F.col("repeated") | F.col("lopsided") | F.col("no_diagonal"))
    )
