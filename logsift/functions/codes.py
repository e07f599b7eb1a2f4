"""Syslog priority codes and their names.

A priority packs facility * 8 + severity.  The names below are the ones the
store shows; their order is the code order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity names for codes 0 to 7.
SEVERITY_NAMES = [
    "Emergency",
    "Alert",
    "Critical",
    "Error",
    "Warning",
    "Notice",
    "Informational",
    "Debug",
]

# Facility names for codes 0 to 23.
FACILITY_NAMES = [
    "Kernel",
    "UserLevel",
    "MailSystem",
    "SystemDaemons",
    "Authorization",
    "Syslog",
    "Printer",
    "News",
    "Uucp",
    "Clock",
    "SecurityAuth",
    "Ftp",
    "Ntp",
    "LogAudit",
    "LogAlert",
    "ClockDaemon",
    "Local0",
    "Local1",
    "Local2",
    "Local3",
    "Local4",
    "Local5",
    "Local6",
    "Local7",
]

# Severities counted as severe in sender reports.
SEVERE_NAMES = ["Emergency", "Alert", "Critical", "Error"]

MAX_PRIORITY = len(FACILITY_NAMES) * 8 - 1


def severity_name(priority: Column) -> Column:
    """Name of the low three bits of a priority; null for a null priority."""
    return F.get(F.array(*[F.lit(n) for n in SEVERITY_NAMES]), priority.bitwiseAND(F.lit(7)))


def facility_name(priority: Column) -> Column:
    """Name of the facility bits of a priority; null when out of range."""
    return F.get(F.array(*[F.lit(n) for n in FACILITY_NAMES]), F.shiftright(priority, 3))


def severity_code(name: Column) -> Column:
    """Code of a severity name, the inverse of :func:`severity_name`."""
    return F.array_position(F.array(*[F.lit(n) for n in SEVERITY_NAMES]), name) - 1


def facility_code(name: Column) -> Column:
    """Code of a facility name, the inverse of :func:`facility_name`."""
    return F.array_position(F.array(*[F.lit(n) for n in FACILITY_NAMES]), name) - 1


def severity_of_code(code: Column) -> Column:
    """Name of a severity code 0..7; null otherwise."""
    return F.get(F.array(*[F.lit(n) for n in SEVERITY_NAMES]), code)


def facility_of_code(code: Column) -> Column:
    """Name of a facility code 0..23; null otherwise."""
    return F.get(F.array(*[F.lit(n) for n in FACILITY_NAMES]), code)
