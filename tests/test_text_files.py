"""Tests for text stage files: exact output, round trips, and validation.

The malformed lines in this module are synthetic test data.
"""

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from corate import StageFolders, run_text_stages
from corate.cli import main
from corate.plans import history_files, loading, text_stages
from corate.plans.history_files import merge_histories
from corate.sources import layouts, text_files
from tests.building import make_df, read_output_lines, write_text
from tests.comparing import assert_rows_equal

RATING_LINES = (
    "1,A,5 1,B,3 2,A,4 2,B,2 2,C,5 3,B,1 3,C,4 3,D,2 4,A,2 4,D,3 5,E,5 6,C,3".split()
)
BAD_LINES = {
    " \t": "blank",
    "7": "too_short",
    "7,A": "too_short",
    ",,": "empty_id",
    "7, ,4": "empty_id",
    "7,A,": "bad_rating",
    "7,A,NaN": "bad_rating",
    "user,movie,rating": "bad_rating",
}


def test_full_run_from_the_command_line(spark, tmp_path):
    ratings = write_text(
        tmp_path / "in", RATING_LINES[:5], [*RATING_LINES[5:], *BAD_LINES]
    )
    histories, matrix, contributions, predictions, recommendations = (
        f"{tmp_path}/{n}" for n in range(5)
    )
    main(
        [
            "run",
            ratings,
            histories,
            matrix,
            contributions,
            predictions,
            recommendations,
            "2",
        ]
    )

    assert sorted(read_output_lines(histories))[:2] == ["1\tA:5,B:3", "2\tA:4,B:2,C:5"]
    assert sorted(read_output_lines(matrix))[:3] == ["A:A\t3", "A:B\t2", "A:C\t1"]
    assert sorted(read_output_lines(contributions))[:3] == [
        "1:C\t5.0,1",
        "1:C\t6.0,2",
        "1:D\t3.0,1",
    ]
    line_counts = [
        len(read_output_lines(stage)) for stage in (matrix, contributions, predictions)
    ]
    assert line_counts == [17, 17, 6]
    assert read_output_lines(recommendations) == [
        "1\tC:3.667",
        "1\tD:4.0",
        "2\tD:3.667",
        "6\tB:3.0",
        "6\tA:3.0",
    ]

    main(["top-k", predictions, str(tmp_path / "five")])
    assert len(read_output_lines(tmp_path / "five")) == 6


def test_run_fails_fast_if_output_directory_exists(spark, tmp_path):
    ratings_dir = write_text(tmp_path / "in", RATING_LINES)
    (tmp_path / "predictions").mkdir()
    with pytest.raises(FileExistsError):
        run_text_stages(spark, ratings_dir, StageFolders.under(str(tmp_path)))
    assert not (tmp_path / "histories").exists()


def test_failed_stage_aborts_run(spark, tmp_path):
    with pytest.raises(AnalysisException):
        run_text_stages(
            spark, str(tmp_path / "missing"), StageFolders.under(str(tmp_path))
        )
    assert not list(tmp_path.iterdir())


def test_line_numbers_are_sequential_across_files_and_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "200",
        }
    )
    lines = [
        f"{user}\t{movie}:{movie % 4}.000" for user in range(40) for movie in range(7)
    ]
    output_dir = str(tmp_path / "lists")
    text_stages.build_recommendations(
        spark, write_text(tmp_path / "in", lines), output_dir, k=3
    )
    expected = [
        (user, rank, movie, score)
        for user in sorted(map(str, range(40)))
        for rank, movie, score in [(3, "6", 2.0), (2, "2", 2.0), (1, "3", 3.0)]
    ]
    assert len(list((tmp_path / "lists").glob("part-*"))) > 1
    assert read_output_lines(output_dir) == [
        "{0}\t{2}:{3}".format(*row) for row in expected
    ]
    numbered_rows = [(*row, line_no) for line_no, row in enumerate(expected, 1)]
    assert_rows_equal(
        text_stages.read_recommendations(spark, output_dir), numbered_rows
    )


def test_contributions_round_trip(spark, tmp_path):
    rows = [
        ("ü 1", "007", 1.2e10, 2**40),
        ("1", "=", -0.1 - 0.2, 1),
        ("1", "2", 1e-9, 3),
    ] * 2
    schema = "user_id string, item_id string, weighted double, cooc bigint"
    output_dir = f"{tmp_path}/c"
    text_files.write_contributions(make_df(spark, rows, schema), output_dir)
    assert sorted(text_files.read_contributions(spark, output_dir).collect()) == sorted(
        rows
    )


def test_histories_round_trip(spark, tmp_path):
    original_df = text_files.read_histories(
        spark, write_text(tmp_path / "a", ["1\tB:3,A:5,A", "1\tB:3"])
    )
    text_files.write_histories(original_df, str(tmp_path / "b"))
    assert read_output_lines(tmp_path / "b") == ["1\tA,A:5.0,B:3.0,B:3.0"]
    assert (
        text_files.read_histories(spark, str(tmp_path / "b")).collect()
        == original_df.collect()
    )


@pytest.mark.parametrize("movie", ["x:y", "x,y", "x\ty", "x\ny", " x", "", None])
def test_export_rejects_ids_that_cannot_round_trip(spark, tmp_path, movie):
    df = make_df(
        spark, [(1, movie, 4.0)], "user_id bigint, item_id string, score double"
    )
    with pytest.raises(SparkRuntimeException, match="cannot be stored"):
        text_files.write_predictions(df, str(tmp_path / "out"))


def test_bad_rating_lines_are_quarantined_with_their_reason(spark, tmp_path):
    lines_df = text_files.read_lines(
        spark, write_text(tmp_path / "in", ["7, x:y ,4,9", *BAD_LINES])
    )
    ratings_df = loading.load_ratings(
        lines_df, f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert_rows_equal(ratings_df, [("7", "x:y", 4.0)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows_equal(
        quarantine_df,
        [("file-0.txt", *line_and_reason) for line_and_reason in BAD_LINES.items()],
    )


def test_bad_stage_lines_have_a_rejection_reason(spark):
    expected_reasons = {
        "a:b": "bad_layout",
        "a:b:c\t1": "bad_layout",
        "a:b\t0": "bad_value",
        " a: b\t+2": None,
    }
    parsed_df = layouts.COOCCURRENCE.parse(
        make_df(spark, [(line,) for line in expected_reasons], "line string")
    )
    assert_rows_equal(parsed_df.select("line", "reason"), expected_reasons.items())


def test_read_raises_on_bad_line_in_fail_mode(spark, tmp_path):
    ratings_df = text_files.read_ratings(
        spark, write_text(tmp_path, ["1,A,5", "7,A"]), on_bad="fail"
    )
    with pytest.raises(SparkRuntimeException, match="too_short"):
        ratings_df.count()


def test_strict_load_is_all_or_nothing(spark, tmp_path):
    input_dir = write_text(tmp_path / "in", RATING_LINES)
    loading.load_ratings_strictly(
        text_files.read_lines(spark, input_dir), f"{tmp_path}/good"
    )
    assert spark.read.parquet(f"{tmp_path}/good").count() == len(RATING_LINES)

    write_text(tmp_path / "in", ["1,A,5", "7,A"])
    with pytest.raises(loading.FileValidationError, match="file-1.txt"):
        loading.load_ratings_strictly(
            text_files.read_lines(spark, input_dir), f"{tmp_path}/bad"
        )
    assert not (tmp_path / "bad").exists()


def test_dump_conversion_returns_rejected_line_count(spark, tmp_path):
    dumps = {
        "tab": write_text(
            tmp_path / "t", ["007\t1\t3.50\tnever", "1::2::3", "1\t2,2\t3"]
        ),
        "colons": write_text(tmp_path / "c", [" 1:: 2 ::3", ""]),
        "pipes": write_text(tmp_path / "p", ["1,2,3"]),
    }
    assert loading.convert_dumps(spark, dumps, f"{tmp_path}/out") == 4
    assert sorted(read_output_lines(tmp_path / "out")) == ["007,1,3.50", "1,2,3"]


def test_delivery_merge_is_idempotent(spark, tmp_path):
    histories_dir = write_text(tmp_path / "h", ["1\tA:5"])
    delivery_dir = write_text(tmp_path / "r", ["1,A,5"])
    first_dir, second_dir, third_dir = (
        str(tmp_path / name) for name in ("first", "second", "third")
    )
    merge_histories(spark, histories_dir, delivery_dir, first_dir)
    merge_histories(spark, histories_dir, delivery_dir, first_dir)
    merge_histories(spark, first_dir, delivery_dir, second_dir)
    assert (
        read_output_lines(first_dir) == read_output_lines(second_dir) == ["1\tA:5,A:5"]
    )

    new_delivery_dir = write_text(tmp_path / "s", ["1,B,2"])
    merge_histories(spark, second_dir, new_delivery_dir, third_dir)
    assert read_output_lines(third_dir) == ["1\tA:5,A:5,B:2"]
    with pytest.raises(FileExistsError):
        merge_histories(spark, histories_dir, new_delivery_dir, first_dir)


def test_delivery_is_deduplicated_by_content_unless_id_is_given(spark, tmp_path):
    histories_dir = write_text(tmp_path / "h", ["1\tA:5"])
    first_dir, second_dir, third_dir = (
        str(tmp_path / name) for name in ("first", "second", "third")
    )
    merge_histories(
        spark, histories_dir, write_text(tmp_path / "r", ["1,B,3", "1,C,4"]), first_dir
    )
    repartitioned_dir = write_text(tmp_path / "s", [], ["1,C,4"], ["1,B,3"])
    merge_histories(spark, first_dir, repartitioned_dir, second_dir)
    merge_histories(
        spark, second_dir, repartitioned_dir, third_dir, delivery_id="the next day"
    )
    assert read_output_lines(second_dir) == ["1\tA:5,B:3,C:4"]
    assert read_output_lines(third_dir) == ["1\tA:5,B:3,B:3,C:4,C:4"]


def test_merge_failure_before_ledger_write_leaves_no_output(
    spark, tmp_path, monkeypatch
):
    def failing_publish(*_args):
        raise InterruptedError

    input_dirs = write_text(tmp_path / "h", ["1\tA:5"]), write_text(
        tmp_path / "r", ["1,B,3"]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(history_files, "publish_small_file", failing_publish)
        merge_histories(spark, *input_dirs, f"{tmp_path}/merged")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["h", "r"]
    merge_histories(spark, *input_dirs, f"{tmp_path}/merged")
    assert read_output_lines(tmp_path / "merged") == ["1\tA:5,B:3"]


@pytest.mark.parametrize("order", [1, -1])
def test_byte_order_mark_in_id_is_preserved_on_any_line(spark, order):
    lines = [("\ufeff1,A,5",), (" \ufeff1,B,4",), ("1,C,3",)][::order]
    output_dir = text_files.write_lines(
        make_df(spark, lines, "line string").coalesce(1)
    )
    assert_rows_equal(text_files.read_lines(spark, output_dir).select("line"), lines)
    users_df = text_files.read_ratings(spark, output_dir).select("user_id")
    assert_rows_equal(users_df, [("\ufeff1",), ("\ufeff1",), ("1",)])
