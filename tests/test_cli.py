import json

import pytest

from jobgauge.cli import COMMANDS, main
from jobgauge.queries import get_catalog
from jobgauge.sources.store import QUARANTINE, open_store
from tests.comparison import collect_sorted_rows
from tests.tables import make_long_page, make_response


def write_json_lines(directory, rows):
    directory.mkdir()
    (directory / "part.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in rows)
    )
    return str(directory)


def test_end_to_end_from_json_to_report(spark, tmp_path, location, capsys):
    adverts = [{"id": 1, "description": "SQL"}, {"id": 2, "redirect_url": "u"}]
    page = {
        "fetch_id": 1,
        "url": "u",
        "fetched_at": "2024-01-01T09:00:00",
        "status": 200,
    }
    responses_dir = write_json_lines(
        tmp_path / "responses", [make_response(1, adverts)]
    )
    snapshots_dir = write_json_lines(
        tmp_path / "pages", [page | {"html": make_long_page("SQL and dbt")}]
    )
    feed_args = [
        "--responses",
        responses_dir,
        "--snapshots",
        snapshots_dir,
        "--format",
        "json",
    ]
    main(["refresh", *feed_args, "--location", location, "--run-date", "2024-01-01"])

    main(["report", "--location", location])
    assert (
        "## ENTRY LEVEL DATA ANALYST\n1. SQL: 2\n2. dbt: 1\n" in capsys.readouterr().out
    )
    main(["show", "--location", location, "--table", "postings"])
    assert "SQL and dbt" in capsys.readouterr().out


def test_query_command_saves_result(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "--query",
            "count_postings",
            "--data-dir",
            awkward_data,
            "--save",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).collect() == [(150,)]


def test_queries_command_lists_every_query_with_purpose(capsys):
    main(["queries"])
    listed = dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())
    assert listed == {name: query.purpose for name, query in get_catalog().items()}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_reports_missing_required_options(command, capsys):
    with pytest.raises(SystemExit):
        main([command])
    assert "the following arguments are required: --" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["ingest", "stream-ingest", "stream-refresh"])
def test_malformed_line_is_quarantined_without_failing_load(
    spark, tmp_path, location, command
):
    responses_dir = write_json_lines(
        tmp_path / "responses", [make_response(1, [{"id": 1}])]
    )
    options = ["--responses", responses_dir, "--format", "json", "--location", location]
    if command == "stream-refresh":
        options += ["--snapshots", write_json_lines(tmp_path / "pages", [])]
    # These truncated records are synthetic test data.
    malformed_lines = ['{"response_id": 2, "status": 200, "bo', '{"response_id": 3']
    for i, line in enumerate(malformed_lines):
        (tmp_path / "responses" / f"cut-{i}.json").write_text(line)
        main([command, *options])
    store = open_store(spark, location)
    assert store.postings().count() == 1
    quarantined = collect_sorted_rows(store.read(QUARANTINE).select("reason", "body"))
    assert quarantined == [("malformed", line) for line in malformed_lines]
