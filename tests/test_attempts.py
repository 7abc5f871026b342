"""Tests for logging and reporting of successful, failed and killed refresh attempts."""

import logging

import pyarrow.parquet as pq
import pytest
from meterflow.runlog import logged_stage, redact_passwords
from meterflow.sources.tables import Table
from tests.support import records
from tests.test_staging import interrupt


def test_failed_stage_logs_error_and_traceback(caplog):
    with pytest.raises(RuntimeError), logged_stage("staging"):
        interrupt()
    (log_record,) = caplog.records
    assert log_record.levelno == logging.ERROR
    assert log_record.getMessage().startswith("staging failed after")
    assert log_record.getMessage().endswith("made-up interruption")
    assert "in interrupt" in caplog.text


# Each case is a fake JDBC URL template and the password to substitute into it.
@pytest.mark.parametrize(
    "url, password",
    [
        ("jdbc:postgresql://db/fleet?user=a&password={}&ssl=true", "swordfish"),
        ("jdbc:sqlserver://db:1433;user=a@b;password={};x=1", "{sword; }}fish}"),
        ("jdbc:mysql://reader:{}@db:3306/fleet", "sword@fish"),
        ("jdbc:oracle:thin:reader/{}@//db:1521/fleet", "swordfish"),
        ("jdbc:oracle:thin:reader/{}@db:1521:fleet", '"sword@fish"'),
    ],
)
@pytest.mark.parametrize("is_wrapped", [False, True])
def test_passwords_are_redacted_from_logs(caplog, url, password, is_wrapped):
    connection_error = OSError(f"{url.format(password)} refused")
    with pytest.raises(OSError), logged_stage("read"):
        if is_wrapped:
            raise OSError("no connection") from connection_error
        raise connection_error
    assert f"OSError: {url.format('***')} refused" in caplog.text
    assert "fish" not in caplog.text + repr(vars(caplog.records[0]))


def test_connection_strings_without_passwords_are_unchanged():
    text = "jdbc:sqlserver://db:1433;user=a@b and jdbc:oracle:thin:@//db:1521/fleet: bad password"
    assert redact_passwords(text) == text
