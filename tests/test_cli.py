"""Tests for the CLI, invoked as a scheduler would invoke it."""

import pytest

from orderloom.cli import PLANS, main
from tests.support import payload


def test_every_plan_supports_help(capsys):
    for args in ([], *([name] for name in PLANS)):
        with pytest.raises(SystemExit) as exc_info:
            main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--strict" in capsys.readouterr().out
