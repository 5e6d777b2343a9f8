"""Tests for the command-line interface."""

import pytest
from wardlens.catalog import QUERIES
from wardlens.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["profit"], "no query or job 'profit'"),
        (["encounters", "--strict"], "takes no --strict"),
        (["encounters"], "missing input table"),
    ],
)
def test_invalid_invocation_exits_with_error_message(
    tmp_path, capsys, arguments, message
):
    assert main(["run", arguments[0], str(tmp_path), *arguments[1:]]) == 1
    assert message in capsys.readouterr().err
