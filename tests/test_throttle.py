"""Notice rate limiting against a direct sequential reading of the rule."""

import datetime
import os
import random

import pytest

from agendaflow.operators import throttle as TH
from agendaflow.plans.common import prepare_session
from agendaflow.sources.tables import read_table
from agendaflow.streaming import jobs


def brute_force(rows, gap):
    kept = []
    by_key = {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[2], r[3], r[1])):
        by_key.setdefault((r[0], r[2]), []).append(r)
    for key, items in by_key.items():
        last = None
        for tenant, nid, kind, ts in items:
            if last is None or ts - last > gap:
                kept.append(nid)
                last = ts
    return sorted(kept)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "tenant_id bigint, notice_id bigint, kind string, ts timestamp_ntz")


def test_example_minutes(spark):
    base = datetime.datetime(2026, 1, 1, 8, 0)
    rows = [(1, i, "paused", base + datetime.timedelta(minutes=m))
            for i, m in enumerate([0, 40, 60, 61, 121, 122])]
    got = sorted(r["notice_id"] for r in TH.throttle(_frame(spark, rows)).collect())
    assert got == [0, 3, 5]


@pytest.mark.parametrize("chunk_seconds", [86400, 5400])
def test_random_bursts_match_sequential_rule(spark, chunk_seconds):
    rnd = random.Random(7)
    base = datetime.datetime(2026, 3, 1)
    rows = []
    nid = 0
    for tenant in (1, 2):
        for kind in ("paused", "outside_hours"):
            t = base
            for _ in range(400):
                t += datetime.timedelta(seconds=rnd.choice([10, 10, 10, 600, 3600, 3601, 7200]))
                rows.append((tenant, nid, kind, t))
                nid += 1
    rows.append(rows[5])  # an exact repeat counts once
    gap = datetime.timedelta(hours=1)
    got = sorted(r["notice_id"] for r in TH.throttle(_frame(spark, rows), gap, chunk_seconds).collect())
    assert got == brute_force(rows, gap)


def test_odd_notices(spark, data_root):
    prepare_session(spark)
    notices = read_table(spark, os.path.join(data_root, "odd"), "notices")
    rows = [tuple(r) for r in notices.select("tenant_id", "notice_id", "kind", "ts").collect()]
    gap = datetime.timedelta(hours=1)
    got = sorted(r["notice_id"] for r in TH.throttle(notices, gap).collect())
    assert got == brute_force(rows, gap)


def test_stream_limits_each_batch_in_chunks_and_carries_the_last_kept_notice(spark, tmp_path, monkeypatch):
    rnd = random.Random(3)
    base, gap = datetime.datetime(2026, 3, 1), datetime.timedelta(hours=1)
    last, expected, limited = {}, [], []
    throttle = TH.throttle
    monkeypatch.setattr(TH, "throttle", lambda *args: limited.append(1) or throttle(*args))
    for part in range(3):  # parts overlap in time, so some notices come late
        rows = [(rnd.choice([1, 1, 1, None]), 1000 * part + i, rnd.choice(["paused", None]),
                 base + datetime.timedelta(days=12 * part, minutes=rnd.randrange(20 * 1440))) for i in range(400)]
        for tenant, nid, kind, ts in sorted(rows, key=lambda r: (r[3], r[1])):
            if (tenant, kind) not in last or ts - last[tenant, kind] > gap:
                expected.append(nid)
                last[tenant, kind] = ts
        _frame(spark, rows).coalesce(1).write.parquet(str(tmp_path / f"notices-{part}.parquet"))
        got = jobs.stream_throttle_notices(spark, str(tmp_path))
        assert sorted(r.notice_id for r in got.collect()) == sorted(expected)
    assert len(limited) == 3
