"""logsift: syslog ingest and analytics on Spark.

Raw syslog transport records (a message topic or archived relay files) are
decoded, parsed into typed entries with a property map, quarantined when they
cannot be parsed, stored in daily partitions with retention, and queried with
search, aggregation and traffic reports.  Every step is a DataFrame
transformation built from Spark's own expressions, so the same code serves
batch jobs and Structured Streaming.
"""

from logsift.operators.parse import (
    classify_lines,
    entries_from_lines,
    parse_records,
    rejects_from_lines,
)

__all__ = [
    "classify_lines",
    "entries_from_lines",
    "parse_records",
    "rejects_from_lines",
]
