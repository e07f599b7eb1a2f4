"""Devices behind addresses, guessed passwords and pseudonyms, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt

import model_data as MD

from logsift.jobs import access


def _number(entry, key):
    value = entry["properties"].get(key)
    return None if value is None else value[1]


def test_devices_match_a_search_through_all_leases(spark, sf001):
    leases, want = collections.defaultdict(list), {}
    entries = MD.entries(sf001)
    for e in entries:
        address, mac, seconds = MD.prop_str(e, "lease"), MD.prop_str(e, "mac"), _number(e, "duration")
        if None not in (address, mac, seconds) and MD.prop_str(e, "state") == "ACK":
            leases[address].append((e["timestamp"], mac.encode(), seconds))
    for e in entries:
        address = MD.prop_str(e, "srcip")
        if address is None or MD.prop_str(e, "action") is None:
            continue
        start, mac, seconds = max((x for x in leases[address] if x[0] <= e["timestamp"]), default=(None, None, 0))
        holds = start is not None and (e["timestamp"] - start).total_seconds() < seconds
        want[e["identity"]] = (address, mac.decode() if holds else None, start.replace(tzinfo=None) if holds else None)
    rows = access.device_attribution(spark, sf001).collect()
    assert len(rows) == len(want)
    assert {(r.topic, r.partition, r.offset): (r.srcip, r.mac, r.lease_start) for r in rows} == want


def test_guessed_logins_match_a_walk_through_each_address(spark, sf001):
    logins, want = collections.defaultdict(list), {}
    for e in MD.entries(sf001):
        if MD.prop_str(e, "srcip") is not None and MD.prop_str(e, "result") in ("success", "failure"):
            logins[MD.prop_str(e, "srcip")].append((e["timestamp"], e["identity"][1:], e))
    for address, events in logins.items():
        run = []
        for _, _, e in sorted(events, key=lambda x: x[:2]):
            if MD.prop_str(e, "result") == "failure":
                run.append(e)
                continue
            if len(run) >= 3:
                users = {MD.prop_str(f, "user") for f in run} - {None}
                want[e["identity"]] = (address, MD.prop_str(e, "user"), len(run), run[0]["timestamp"].replace(tzinfo=None), len(users))
            run = []
    rows = access.guessed_logins(spark, sf001).collect()
    assert {(r.topic, r.partition, r.offset): (r.srcip, r.user, r.failures, r.first_failure, r.users) for r in rows} == want


def test_pseudonyms_are_stable_and_hide_values(spark, odd):
    # Made-up secrets for the test.
    one, again, other = (
        {(r.topic, r.partition, r.offset): r for r in access.pseudonymized_entries(spark, odd, secret).collect()} for secret in ("a", "a", "b")
    )
    want = {e["identity"]: e["properties"] for e in MD.entries(odd)}
    assert one.keys() == want.keys()
    seen = {}
    for identity, properties in want.items():
        row = one[identity]
        personal = {k: v for k, v in properties.items() if k.lower() in ("user", "srcip", "clientip", "lease", "mac")}
        assert row.pseudonyms.keys() == personal.keys() and row.properties.keys() == properties.keys() - personal.keys()
        assert row.pseudonyms == again[identity].pseudonyms
        for key, value in personal.items():
            assert seen.setdefault(value, row.pseudonyms[key]) == row.pseudonyms[key] != other[identity].pseudonyms[key]
    assert len(set(seen.values())) == len(seen) > 0 and "message" not in one[identity].asDict()


def test_a_lease_ends_after_its_duration(spark):
    from logsift.plans.access import device_attribution

    # Made-up leases and requests for the test; the second request comes as the lease ends, a day later.
    noon = dt.datetime(2026, 3, 5, 12)

    def entry(offset, at, **properties):
        values = {k: (v, None) if isinstance(v, str) else (None, float(v)) for k, v in properties.items()}
        return ("syslog", 0, offset, at, values)

    rows = [
        entry(1, noon, lease="10.0.0.1", mac="aa", duration=86400, state="ACK"),
        entry(2, noon + dt.timedelta(hours=23), srcip="10.0.0.1", action="Denied"),
        entry(3, noon + dt.timedelta(hours=24), srcip="10.0.0.1", action="Denied"),
        entry(4, noon, srcip="10.0.0.1", action="Denied"),
        entry(5, noon - dt.timedelta(seconds=1), srcip="10.0.0.1", action="Denied"),
    ]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, properties map<string,struct<str:string,num:double>>")
    assert {r.offset: r.mac for r in device_attribution(frame).collect()} == {2: "aa", 3: None, 4: "aa", 5: None}
