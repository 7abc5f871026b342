"""Map each named query to its reference SQL statement, if it has one."""

from meterflow.plans import (
    feeds_sql,
    identity_sql,
    learning_sql,
    quality_sql,
    readings_sql,
    reports_sql,
    streams_sql,
    usage_sql,
)
from meterflow.plans.catalog import QUERIES

_MODULES = (
    feeds_sql,
    identity_sql,
    learning_sql,
    quality_sql,
    readings_sql,
    reports_sql,
    streams_sql,
    usage_sql,
)

STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in _MODULES
    if hasattr(module, name.upper())
}
