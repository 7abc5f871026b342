"""Log per-stage row counts, durations and errors to the ``meterflow`` logger."""

import logging
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

LOG = logging.getLogger("meterflow")

# Match passwords in connection strings, capturing the prefix as group 1. Covers password options
# (plain, braced or quoted), URL credentials and Oracle's user/password@host syntax.
_PASSWORD_PATTERNS = [
    re.compile(
        r"""(?i)((?:password|pwd)\s*=\s*)(?:\{(?:[^}]|\}\})*+\}|"[^"]*"|[^;&\s]+)"""
    ),
    re.compile(r"(//[^/:@\s]+:)[^/;\s]+(?=@)"),
    re.compile(r"""(?i)(jdbc:oracle:\w+:[^/@\s]+/)(?:"[^"]*"|[^@\s]+)(?=@)"""),
]


def redact_passwords(text: str) -> str:
    """Replace any connection string passwords in ``text`` with ``***``."""
    for pattern in _PASSWORD_PATTERNS:
        text = pattern.sub(r"\1***", text)
    return text


def _redact_log_record(record: logging.LogRecord) -> bool:
    """Redact passwords from the message and traceback, since database errors include their URL.

    An exception containing a password is passed to handlers as redacted text, without ``exc_info``.
    """
    if (
        redacted_message := redact_passwords(record.getMessage())
    ) != record.getMessage():
        record.msg, record.args = redacted_message, None
    if record.exc_info:
        trace = logging.Formatter().formatException(record.exc_info)
        if (redacted_trace := redact_passwords(trace)) != trace:
            record.exc_info, record.exc_text = None, redacted_trace
    return True


LOG.addFilter(_redact_log_record)


@dataclass
class StageMetrics:
    """Metrics for one pipeline stage. The caller sets ``n_rows`` if the stage produces rows."""

    name: str
    n_rows: int | None = None
    seconds: float = 0.0
    has_failed: bool = False


_FINISHED_STAGES: ContextVar[list[StageMetrics] | None] = ContextVar(
    "finished_stages", default=None
)


@contextmanager
def logged_stage(name: str) -> Iterator[StageMetrics]:
    """Log a stage's row count and duration. On failure, log the traceback and re-raise."""
    metrics = StageMetrics(name)
    start_time = time.monotonic()
    try:
        yield metrics
    except BaseException as error:
        metrics.seconds, metrics.has_failed = time.monotonic() - start_time, True
        LOG.exception("%s failed after %.2f s: %s", name, metrics.seconds, error)
        raise
    else:
        metrics.seconds = time.monotonic() - start_time
        outcome = "done" if metrics.n_rows is None else f"{metrics.n_rows} rows"
        LOG.info("%s: %s in %.2f s", name, outcome, metrics.seconds)
    finally:
        if (finished_stages := _FINISHED_STAGES.get()) is not None:
            finished_stages.append(metrics)


@contextmanager
def collected_stages() -> Iterator[list[StageMetrics]]:
    """Yield a list that collects the metrics of each stage that finishes within the context."""
    stages: list[StageMetrics] = []
    token = _FINISHED_STAGES.set(stages)
    try:
        yield stages
    finally:
        _FINISHED_STAGES.reset(token)
