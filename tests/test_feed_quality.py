"""Alert episodes, alert reconciliation, message quarantine and alert table repair."""

import datetime as dt
import json
import random

from tests.helpers import T0
from tickwatch.operators import reports
from tickwatch.operators.coverage import blind_spots
from tickwatch.operators.episodes import alert_episodes
from tickwatch.operators.naming import name_history, with_names
from tickwatch.operators.quality import reconcile_alerts
from tickwatch.plans import repair
from tickwatch.sources.messages import with_fault

HOUR = dt.timedelta(hours=1)


def naive_episodes(rows):
    found = []
    for row in sorted(rows, key=lambda r: (r[0], r[2])):
        last = found[-1] if found else None
        if last and last[0][0] == row[0] and row[2] - last[-1][2] <= HOUR:
            last.append(row)
        else:
            found.append([row])
    out = set()
    for e in found:
        best = min(e, key=lambda r: (-r[3], r[2], r[1]))
        others = sum(o[0][0] != e[0][0] and o[0][2] <= e[-1][2] and e[0][2] <= o[-1][2] for o in found)
        out.add((e[0][0], e[0][2], e[-1][2], len(e), len({r[1] for r in e}), best[3], best[1], others))
    return out


def test_episodes_match_a_plain_reading(spark):
    rnd = random.Random(3)
    rows = []
    for coin in range(1, 6):
        at = T0
        for i in range(40):
            at += rnd.choice([dt.timedelta(0), dt.timedelta(minutes=20), HOUR, HOUR + dt.timedelta(microseconds=1), 3 * HOUR])
            rows += [(coin, f"{coin}-{i}", at, float(rnd.randint(2, 5)))] * rnd.choice([1, 1, 2])
    alerts = spark.createDataFrame(rows, "id int, event_id string, event_ts timestamp, z_score double")
    found = alert_episodes(alerts, 3_600_000_000).collect()
    assert {tuple(r) for r in found} == naive_episodes(rows)
    assert len(found) == len(naive_episodes(rows)) and sum(r.alerts for r in found) == len(rows)
    assert alert_episodes(alerts.limit(0), 3_600_000_000).count() == 0


def test_alerts_are_reconciled(spark):
    kind = "event_id string, id int, z_score double"
    fresh = spark.createDataFrame([("a", 1, 3.0), ("a", 1, 4.0), ("b", 1, 3.0)], kind)
    stored = spark.createDataFrame([("a", 1, 3.5), ("c", None, 3.0), ("c", 7, float("nan"))], kind)
    found = {r.event_id: tuple(r)[1:] for r in reconcile_alerts(fresh, stored).collect()}
    assert found["a"] == (1, "agreed", 2, 1, 4.0, 3.5)
    assert found["b"] == (1, "missing", 1, 0, 3.0, None)
    assert found["c"][:5] == (7, "unexplained", 0, 2, None) and found["c"][5] != found["c"][5]


def test_every_bad_message_has_its_first_reason(spark):
    # made-up messages, some of them damaged on purpose
    good = {"id": 1, "last_updated": "2026-03-01T00:00:00.000Z", "percent_change_1h": 0.5}
    text = json.dumps(good)
    cases = [
        (None, "no value"), ("", "no value"), (" ", "unreadable"), (text[:-9], "unreadable"), (text[:-1], "unreadable"),
        (text + " x", "unreadable"), (text + text, "unreadable"), (f"{text},{text}", "unreadable"), (f"[{text}]", "unreadable"),
        ("null", "unreadable"), ("7", "unreadable"), ("{}", "no id"), (json.dumps(good | {"id": None}), "no id"),
        (json.dumps(good | {"id": "x"}), "no id"), (json.dumps(good | {"last_updated": "soon"}), "no event time"),
        (json.dumps(good | {"percent_change_1h": float("nan")}), "no metric"),
        (json.dumps(good | {"percent_change_1h": None}), "no metric"),
        (text, None), (text + "\n", None), (json.dumps(good | {"price": float("nan"), "more": {"a": [1]}}), None)]
    messages = spark.createDataFrame([(i, t and t.encode() if t != "" else b"") for i, (t, _) in enumerate(cases)],
                                     "offset long, value binary")
    found = {cases[r.offset][0]: r.reason for r in with_fault(messages).collect()}
    assert found == dict(cases)


def test_only_days_with_copies_are_rewritten(spark, tmp_path):
    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), None]
    rows = [("a", float("nan"), days[0]), ("a", float("nan"), days[0]), ("a", 1.0, days[0]), ("b", 1.0, days[1]),
            ("c", None, days[2]), ("c", None, days[2]), ("c", None, days[2])]
    table = repair.store_alert_table(
        spark.createDataFrame(rows, "event_id string, z_score double, event_dt date"), f"{tmp_path}/warehouse")
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "warehouse").rglob("*.parquet") if p.is_file()}
    found = {tuple(r) for r in repair.repair_table(spark, table).collect()}
    assert found == {(days[0], 3, 2, 1), (days[2], 3, 1, 2)}
    assert sorted((r.event_id, str(r.event_dt)) for r in spark.table(table).collect()) == [
        ("a", "2026-03-01"), ("a", "2026-03-01"), ("b", "2026-03-02"), ("c", "None")]
    assert all(p.stat().st_mtime_ns == t for p, t in untouched.items())
    assert repair.repair_table(spark, table).count() == 0 and spark.table(table).count() == 4


def test_recent_alerts_cut_ties_after_the_names_are_known(spark):
    alerts = spark.range(51).selectExpr(
        "'e' event_id", "string(id) alert_id", "if(id = 50, null, 1) id", "timestamp'2026-03-01' event_ts", "50d - id curr_price",
        "1d mean", "1d std", "3d z_score", "date'2026-03-01' event_dt")
    quotes = spark.sql("select 1 id, 'Coin' name, 'C' symbol")
    rows = reports.recent_alerts(alerts, quotes).collect()
    assert len(rows) == 50 and [r.coin for r in rows] == [None] + ["C"] * 49


def test_alerts_carry_the_name_of_their_time(spark):
    day = dt.timedelta(days=1)
    quotes = [(1, " Ore ", "ore", T0, T0), (1, "Ore", "ORE ", T0 + day, T0), (1, "Gold", "ORE", T0 + 2 * day, T0),
              (1, "Ore", "ORE", T0 + 3 * day, T0), (1, "Tin", "ORE", T0 + 3 * day, T0 - day),
              (1, " ", "X", T0 + 4 * day, T0), (1, None, "X", T0 + 4 * day, T0), (2, "New", "N", None, T0)]
    history = name_history(spark.createDataFrame(
        quotes, "id int, name string, symbol string, last_updated timestamp, polled_at timestamp"))
    assert [tuple(r) for r in history.orderBy("valid_from").collect()] == [
        (1, "Ore", "ORE", T0, T0 + 2 * day), (1, "Gold", "ORE", T0 + 2 * day, T0 + 3 * day),
        (1, "Ore", "ORE", T0 + 3 * day, None)]
    alerts = spark.createDataFrame(
        [("a", 1, T0 - day, "old"), ("b", 1, T0 + 2 * day, "old"), ("b", 1, T0 + 2 * day, "old"), ("c", 1, None, "old"),
         ("d", 2, T0, "old"), ("e", None, T0, "old")], "event_id string, id int, event_ts timestamp, name string")
    named = sorted((r.event_id, r.name) for r in with_names(alerts, history).collect())
    assert named == [("a", "Ore"), ("b", "Gold"), ("b", "Gold"), ("c", None), ("d", None), ("e", None)]
    assert name_history(spark.createDataFrame([], "id int, name string, symbol string, last_updated timestamp, "
                                                  "polled_at timestamp")).count() == 0
