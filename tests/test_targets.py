"""Tests for option validation in the refresh command."""

from pathlib import Path

import pytest

from meterflow import cli
from meterflow.sources.tables import Table


@pytest.mark.parametrize(
    "options", [["--new-rows", "--report", "span_usage"], ["--overlap", "5"]]
)
def test_rejects_options_with_no_effect(spark, tmp_path, options):
    with pytest.raises(SystemExit, match="--new-rows"):
        cli.main(["refresh", str(tmp_path), *options])
