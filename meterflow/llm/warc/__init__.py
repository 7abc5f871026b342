"""Web archives packaged as ZIP files in the WACZ layout, written and read in place."""

from meterflow.llm.warc.pages import pages_of
from meterflow.llm.warc.reading import (
    list_members,
    list_packages,
    read_index,
    read_packages,
    read_records,
    with_originals,
)
from meterflow.llm.warc.writing import write_packages

__all__ = [
    "list_members",
    "list_packages",
    "pages_of",
    "read_index",
    "read_packages",
    "read_records",
    "with_originals",
    "write_packages",
]
