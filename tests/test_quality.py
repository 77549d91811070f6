"""Data-quality reports against brute force on the odd tables (nulls, repeats, look-alikes)."""

import collections
import os
import unicodedata

import pytest

from scorewright.plans import quality
from scorewright.plans.inputs import line_events, message_events


@pytest.fixture(scope="module")
def folder(data_dir):
    path = os.path.join(data_dir, "odd")
    return path if os.path.exists(path) else os.path.join(data_dir, "sf0.001")


def test_users_on_several_teams(spark, folder):
    teams, events = collections.defaultdict(set), collections.Counter()
    for r in line_events(spark, folder, ()).collect():
        teams[r.user].add(r.team)
        events[r.user] += 1
    expected = {u: (len(t), sorted(t), events[u]) for u, t in teams.items() if len(t) >= 2}
    got = {r.user: (r.team_count, r.teams, r.events) for r in quality.users_on_several_teams(spark, folder).collect()}
    assert got == expected


def test_user_name_lookalikes(spark, folder):
    names, events = collections.defaultdict(set), collections.Counter()
    for r in line_events(spark, folder, ()).collect():
        key = unicodedata.normalize("NFC", r.user.strip()).casefold()
        names[key].add(r.user)
        events[key] += 1
    expected = {k: (sorted(v), events[k]) for k, v in names.items() if len(v) >= 2}
    got = {r.folded: (r.names, r.events) for r in quality.user_name_lookalikes(spark, folder).collect()}
    assert got == expected


def test_approx_active_users_within_tolerance(spark, folder):
    exact = {(r.team, r.day): r.users for r in quality.active_users_per_team_day(spark, folder).collect()}
    approx = {(r.team, r.day): r.users_estimate for r in quality.approx_active_users_per_team_day(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    close = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= max(0.15 * v, 1) for k, v in exact.items())


def test_delay_quantiles_are_near_their_ranks(spark, folder):
    delays = collections.defaultdict(list)
    for r in message_events(spark, folder, ("publish_time",)).collect():
        delays[r.team].append((r.publish_time - r.event_time).total_seconds())
    got = {r.team: r for r in quality.event_delay_quantiles(spark, folder).collect()}
    assert got.keys() == delays.keys()
    for team, values in delays.items():
        values.sort()
        n = len(values)
        assert got[team].events == n
        for q, v in [(0.5, got[team].p50), (0.9, got[team].p90), (0.99, got[team].p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-6]
            assert ranks, (team, q, v)
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1)
