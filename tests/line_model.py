"""A plain-Python statement of the parse rules, used to check the Spark jobs.

It works one line at a time and is only meant for small test inputs.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

HEADER = re.compile(
    r"(\d{1,3}(?:\.\d{1,3}){3})\|<(\d{1,3})>1 (\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ)"
    r" ([\w-]+) ([\w-]+) ([\w-]+) ([\w-]+) ([\w-]+)",
    re.ASCII,
)
PAIR = re.compile(r'(\w+)=(?:"([\w .:-]+)"|([\d.:]+))', re.ASCII)
NUMBER = re.compile(r"\d*\.?\d*", re.ASCII)

SEVERITIES = ["Emergency", "Alert", "Critical", "Error", "Warning", "Notice", "Informational", "Debug"]
FACILITIES = [
    "Kernel", "UserLevel", "MailSystem", "SystemDaemons", "Authorization", "Syslog",
    "Printer", "News", "Uucp", "Clock", "SecurityAuth", "Ftp", "Ntp", "LogAudit",
    "LogAlert", "ClockDaemon", "Local0", "Local1", "Local2", "Local3", "Local4",
    "Local5", "Local6", "Local7",
]


def pairs_of(payload: str) -> list[tuple[str, str | None, float | None]]:
    out = []
    for m in PAIR.finditer(payload):
        key, quoted, bare = m.group(1), m.group(2), m.group(3)
        if quoted is not None:
            out.append((key, quoted, None))
        elif NUMBER.fullmatch(bare) and any(c.isdigit() for c in bare):
            out.append((key, None, float(bare)))
        else:
            out.append((key, bare, None))
    return out


def parse(line: str | None):
    """(reason, entry) where exactly one is None; entry is a dict."""
    if line is None or line == "":
        return "empty", None
    m = HEADER.match(line)
    if not m:
        return "no_header", None
    pri = int(m.group(2))
    if pri >= 192:
        return "bad_priority", None
    if len(line) == m.end():
        return "no_payload", None
    try:
        ts = datetime.strptime(m.group(3), "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
    except ValueError:
        return "bad_timestamp", None
    payload = line[m.end() + 1:]
    props = {}
    for key, s, n in pairs_of(payload):
        props[key] = (s, n)
    return None, {
        "sourceIp": m.group(1),
        "facility": FACILITIES[pri >> 3],
        "severity": SEVERITIES[pri & 7],
        "properties": props,
        "message": line,
        "timestamp": ts,
        "hostName": m.group(4),
        "appName": m.group(5),
        "procId": m.group(6),
        "msgId": m.group(7),
        "payload": payload,
    }
