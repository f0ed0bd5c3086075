"""End-to-end tests for CLI workflows and their exit codes."""

import json

import pytest

from tests.support import (
    artist,
    assert_rows_equal,
    lastfm_chart_responses,
    raw_row,
    create_raw_table,
    responses,
)
from tracklake.cli import ExitCode, main


def test_pipeline_runs_end_to_end_from_responses_to_sql(spark, tmp_path, layers):
    responses_df = responses(
        spark,
        lastfm_chart_responses(1, ["a", "b"]) + lastfm_chart_responses(2, ["c"])[:1],
    )
    responses_df.write.parquet(f"{tmp_path}/api_responses.parquet")
    data_args = ["--data", str(tmp_path)]
    landing_args = ["--folder", f"{tmp_path}/landing"]
    target_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--layers",
        layers.raw,
        layers.staging,
        layers.marts,
    ]
    strict_rules_path = tmp_path / "rules.json"
    strict_rules_path.write_text(
        json.dumps([{"rule": "not_null", "model": "stg_tracks", "column": "album_id"}])
    )

    assert (
        main(["extract", *data_args, *landing_args, "--day", "2024-06-02"])
        == ExitCode.REFUSED
    )
    assert (
        main(["extract", *data_args, *landing_args, "--day", "2024-06-01"])
        == ExitCode.OK
    )
    assert main(["load", *target_args, *landing_args]) == ExitCode.OK
    assert main(["build", *target_args, "--only", "marts"]) == ExitCode.OK
    assert main(["test", *target_args]) == ExitCode.OK
    assert (
        main(["test", *target_args, "--rules", str(strict_rules_path)])
        == ExitCode.RULES_FAILED
    )

    # Simulate a new session, which starts with an empty catalog.
    spark.sql(f"DROP DATABASE {layers.marts} CASCADE")
    statement = f"SELECT track_name, popularity_normalised FROM {layers.marts}.fct_audio_features"
    assert (
        main(["sql", statement, *target_args, "--out", f"{tmp_path}/out"])
        == ExitCode.OK
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out"), [("a", 41.0), ("b", 41.0)])

    assert main(["build-albums", *target_args, *data_args]) == ExitCode.OK
    assert main(["archive", "0", *target_args]) == ExitCode.OK
    assert main(["document", *target_args]) == ExitCode.OK
    for day, expected in [("2024-05-31", []), ("2024-06-09", [("Echo",)])]:
        output_path = f"{tmp_path}/{day}"
        assert (
            main(
                [
                    "artists",
                    day,
                    *target_args,
                    "--artist",
                    " ECHO",
                    "--out",
                    output_path,
                ]
            )
            == ExitCode.OK
        )
        assert_rows_equal(
            spark.read.parquet(output_path).select("artist_name"), expected
        )


def test_query_accepts_only_supported_parameters(spark, tmp_path):
    rows = [
        raw_row(artist(name, followers=n), n)
        for name in ("Nova", "Echo")
        for n in (1, 5)
    ]
    create_raw_table(spark, rows).write.parquet(f"{tmp_path}/raw_artists.parquet")
    options = ["--data", str(tmp_path), "--day", "2024-06-07", "--artist", "nova"]
    assert (
        main(["query", "artist_as_of", *options, "--out", f"{tmp_path}/out"])
        == ExitCode.OK
    )
    result_df = spark.read.parquet(f"{tmp_path}/out").select(
        "artist_name", "follower_count"
    )
    assert_rows_equal(result_df, [("Nova", 5)])
    assert main(["query", "stg_artists", *options]) == ExitCode.BAD_USAGE


def test_stream_command_ingests_new_files_and_exports_table(spark, tmp_path):
    command = [
        "stream",
        "responses",
        "--data",
        str(tmp_path),
        "--warehouse",
        f"{tmp_path}/store",
    ]
    for day in (1, 2):
        responses_df = responses(spark, lastfm_chart_responses(day, ["a"]))
        responses_df.write.parquet(f"{tmp_path}/api_responses.parquet", mode="append")
        assert main([*command, "--out", f"{tmp_path}/out-{day}"]) == ExitCode.OK
        exported_df = spark.read.parquet(f"{tmp_path}/out-{day}")
        assert_rows_equal(exported_df.select("attempts", "alert"), [(2, False)] * day)


def test_unknown_provider_is_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["refresh", "--data", "x", "--warehouse", "y", "--provider", "radio"])
    assert "unknown provider" in capsys.readouterr().err


def test_lists_every_query_with_description(capsys):
    assert main(["queries"]) == ExitCode.OK
    lines = capsys.readouterr().out.splitlines()
    assert (
        "most_played_tracks: The 20 most played tracks of the whole catalogue." in lines
    )
    assert all(line.endswith(".") for line in lines)
