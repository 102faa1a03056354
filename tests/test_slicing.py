"""Row-count windows stay exact when a key is cut into many small slices."""

import datetime as dt
import math
import random

import pandas as pd
import pytest

from tests.helpers import T0, events
from tickwatch.operators import calibrate


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(calibrate, "SLICE_ROWS", 80)
    monkeypatch.setattr(calibrate, "RANGES", 7)


def sample(spark, seed=5):
    rnd = random.Random(seed)
    rows = []
    for key in (1, 2, None):
        t = T0
        for i in range(400 if key == 1 else 60):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 3, 40]))
            v = rnd.choice([rnd.gauss(0, 1), rnd.gauss(0, 1), None, float("nan")])
            rows.append((key, t if rnd.random() > 0.02 else None, v, float(i)))
    return events(spark, rows)


def expected(pdf, size):
    out = {}
    pdf = pdf.assign(_k=pdf["id"].fillna(-1))
    pdf = pdf.sort_values(["_k", "event_ts", "event_id", "percent_change_1h"],
                          na_position="last", kind="mergesort")
    for _, g in pdf.groupby("_k", sort=False):
        vals = g["percent_change_1h"].tolist()
        for i, eid in enumerate(g["event_id"]):
            window = vals[max(0, i - size + 1): i + 1]
            ok = len(window) == size and all(v is not None and not math.isnan(v) for v in window)
            out.setdefault(eid, []).append(pd.Series(window).std() if ok else None)
    return out


def test_rolling_stats_exact_across_slices(spark, tiny_slices):
    df = sample(spark)
    got = {}
    for r in calibrate.rolling_volatility(df, sizes=(6, 72)).collect():
        got.setdefault(r.event_id, []).append((r.vol_6, r.vol_72))
    pdf = df.toPandas()
    want6, want72 = expected(pdf, 6), expected(pdf, 72)
    assert got.keys() == want6.keys()
    for eid, pairs in got.items():
        g6 = sorted((x is None, x or 0.0) for x, _ in pairs)
        w6 = sorted((x is None, x or 0.0) for x in want6[eid])
        g72 = sorted((x is None, x or 0.0) for _, x in pairs)
        w72 = sorted((x is None, x or 0.0) for x in want72[eid])
        for a, b in zip(g6 + g72, w6 + w72):
            assert a[0] == b[0] and math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-12)


def test_autocorrelation_same_with_and_without_slices(spark, monkeypatch):
    df = sample(spark, 9)
    whole = {(r.id, r.lag): (r.acf, r.band) for r in calibrate.autocorrelation(df, max_lag=12).collect()}
    monkeypatch.setattr(calibrate, "SLICE_ROWS", 30)
    monkeypatch.setattr(calibrate, "RANGES", 7)
    sliced = {(r.id, r.lag): (r.acf, r.band) for r in calibrate.autocorrelation(df, max_lag=12).collect()}
    assert whole.keys() == sliced.keys()
    for k, (a, b) in whole.items():
        assert math.isclose(a, sliced[k][0], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(b, sliced[k][1], rel_tol=1e-9, abs_tol=1e-12)
