"""Jobs over landed files, stored messages and alert lists against a plain reading in Python."""

import datetime as dt
import json
import math
import os
import statistics
from collections import defaultdict

import pytest

from tests.conftest import data_root
from tests.helpers import landing
from tickwatch.operators.review import alert_context
from tickwatch.plans import calibration, review
from tickwatch.streaming import jobs

DAY = dt.datetime(2026, 3, 2)
RAW = "id,event_id,symbol,event_ts,percent_change_1h"
ALERT = "id,event_id,event_ts,curr_val,past_vals,past_timestamps,mean,std,z_score,alert_id"


def value(i):
    return 40.0 if i % 23 == 7 else round(math.sin(i) * 3, 3)


def test_calibration_report(spark, tmp_path):
    lines = [f"{k},e{k}-{i:03},S,{(DAY + dt.timedelta(minutes=i)).isoformat()}Z,{value(i * k)}"
             for k in (1, 2) for i in range(90)]
    data = landing(tmp_path, [
        (f"raw_output/event_dt=2026-03-0{n + 2}/part-{n}.csv", "\n".join([RAW, *lines[n::3]])) for n in range(3)])
    scores = []
    for k in (1, 2):
        series = [value(i * k) for i in range(90)]
        windows = [series[i - 11:i + 1] for i in range(11, 90)]
        scores += [(w[-1] - statistics.mean(w)) / statistics.stdev(w) for w in windows]
    want = {f"rate_{t}": sum(abs(z) > t for z in scores) / 180 for t in (2.0, 2.5, 3.0, 3.5)}
    mean = statistics.mean(scores)
    want["kurtosis"] = (statistics.mean((z - mean) ** 4 for z in scores)
                        / statistics.pvariance(scores) ** 2 - 3)
    found = {r.statistic: r.value for r in calibration.calibration_report(spark, data).collect()}
    assert found == pytest.approx(want) and want["rate_2.5"] > 0


def test_review_set_takes_the_strongest_alert_of_the_busiest_day(spark, tmp_path):
    def alert(k, event, z, lists=('"[1.0, 2.5]"', '"[2026-03-02 00:00:00, 2026-03-02 00:05:00]"')):
        return f"{k},{event},2026-03-02T00:10:00Z,9.0,{lists[0]},{lists[1]},2.0,1.0,{z},{event}"

    data = landing(tmp_path, [
        ("alerts/event_dt=2026-03-01/a.csv", "\n".join([ALERT, alert(1, "other-day", 99)])),
        ("alerts/event_dt=2026-03-02/a.csv", "\n".join([ALERT, alert(1, "weak", 2.1), alert(1, "strong", 7.0)])),
        ("alerts/event_dt=2026-03-02/b.csv", "\n".join([ALERT, alert(2, "no-lists", 2.2, ("", ""))])),
        ("raw_output/event_dt=2026-03-02/a.csv", f"{RAW}\n1,strong,KRN,2026-03-02T00:10:00Z,9.0")])
    rows = [(r.id, r.event_id, r.symbol, r.point, r.value, r.is_current, r.band_upper, r.is_anomaly, r.view_lower)
            for r in review.alert_review_set(spark, data).orderBy("id", "point").collect()]
    assert rows == [(1, "strong", "KRN", 0, 1.0, False, 4.5, True, -10.5), (1, "strong", "KRN", 1, 2.5, False, 4.5, True, -10.5),
                    (1, "strong", "KRN", 2, 9.0, True, 4.5, True, -10.5), (2, "no-lists", None, 0, 9.0, True, 4.5, False, -10.5)]


def test_alert_context_fills_the_shorter_list(spark):
    at = dt.datetime(2026, 3, 2, 1)
    rows = [("a", "a", at, 5.0, "[1.0, 2.0]", "[2026-03-02 00:30:00]"), ("b", "b", at, 5.0, None, "[]"), ("c", "c", at, 6.0, "[]", "[]")]
    alerts = spark.createDataFrame(rows, "alert_id string, event_id string, event_ts timestamp, curr_price double, "
                                         "past_prices string, past_timestamps string")
    found = [(r.alert_id, r.point, r.ts, r.value, r.is_current) for r in alert_context(alerts).orderBy("alert_id", "point").collect()]
    assert found == [("a", 0, at - dt.timedelta(minutes=30), 1.0, False), ("a", 1, None, 2.0, False), ("a", 2, at, 5.0, True),
                     ("c", 0, at, 6.0, True)]


def plain_alerts(messages):
    """(id, time, value, baseline size) of every alert among the JSON texts."""
    coins = defaultdict(list)
    for text in messages:
        try:
            quote = json.loads(text or b"")
            at = dt.datetime.fromisoformat(quote["last_updated"]).replace(tzinfo=None)
            if quote["id"] is not None and not math.isnan(quote["percent_change_1h"]):
                coins[quote["id"]].append((at, quote["percent_change_1h"], quote["price"]))
        except (ValueError, TypeError, KeyError):
            continue
    found = []
    for coin, quotes in coins.items():
        quotes.sort(key=lambda q: q[0])
        for i, (at, now, _) in enumerate(quotes):
            base = [v for t, v, _ in quotes[:i] if t >= at - dt.timedelta(hours=1)]
            if len(base) > 10 and min(base) < max(base) and abs(now - statistics.fmean(base)) > 2 * statistics.pstdev(base):
                found.append((coin, at, now, len(base)))
    return sorted(found)


def test_the_entry_job_stores_every_message_and_the_alerts(spark, tmp_path):
    data = os.path.join(data_root(), "odd")
    alerts = jobs.run_detector(spark, data, out=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/raw_output").count() == spark.read.parquet(f"{data}/quote_messages.parquet").count()
    assert alerts.where("z_score <= 2").count() == 0
