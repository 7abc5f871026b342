"""Registry of all named queries, keyed by function name."""

import inspect

from meterflow.plans import (
    estimates,
    feeds,
    identity,
    learning,
    quality,
    readings,
    reports,
    streams,
    usage,
)

QUERIES = {
    name: member
    for module in (
        usage,
        feeds,
        readings,
        reports,
        quality,
        identity,
        estimates,
        learning,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
