"""Tests for the command-line interface."""

import inspect
from pathlib import Path

import pytest

from hemwise import cli
from hemwise.jobs.feed import fit_errors
from hemwise.sources.outputs import get_latest_run


@pytest.mark.parametrize(
    ("kind", "commands"), [("job", cli.JOBS), ("query", cli.QUERIES)]
)
def test_every_command_prints_help(capsys, kind, commands):
    for command in commands:
        with pytest.raises(SystemExit) as exc_info:
            cli.parse_arguments([kind, command.__name__, "--help"])
        assert exc_info.value.code == 0
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_docs_include_every_query_docstring():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for query in cli.QUERIES:
        description = inspect.getdoc(query).replace("``", "`")
        assert f"### `{query.__name__}`\n\n{description}\n" in docs


def test_job_parameters_map_to_cli_arguments():
    command_line = "job fit_errors feed wearers out --genders male female --size-column bottom_size"
    options = cli.parse_arguments(command_line.split())
    assert options.command is fit_errors
    assert (options.feed_json, options.wearers_csv, options.output) == (
        "feed",
        "wearers",
        "out",
    )
    assert (options.genders, options.size_column) == (["male", "female"], "bottom_size")


def test_query_result_is_saved_and_printed(spark, odd_dir, tmp_path, capsys):
    argv = [
        "--save",
        str(tmp_path),
        "query",
        "garment_preview",
        odd_dir,
        "--count",
        "3",
    ]
    cli.run_command(spark, cli.parse_arguments(argv))
    assert "|line_no|product_id|" in capsys.readouterr().out
    assert get_latest_run(spark, str(tmp_path)).read("garment_preview").count() == 3
