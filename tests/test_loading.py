"""Loads into the warehouse tables, from the landing folder to the dashboard."""
import csv
import os

import pytest

from tests.conftest import data_root
from tests.helpers import add_files, landing
from tickwatch.operators import reports
from tickwatch.plans import ingest, review, summary, warehouse, workspace
from tickwatch.sources.tables import read_table

EVENT_HEADER = "id,name,symbol,price,event_ts,event_id"


@pytest.fixture(scope="module")
def small():
    return f"{data_root()}/sf0.001"


def event_file(day, *ids):
    lines = [f'{i},"coin, {i}",C{i},1.5,2026-03-{day:02d}T00:00:00.123456Z,e{i}' for i in ids]
    return f"raw_output/event_dt=2026-03-{day:02d}/part-{ids[0]}.csv", "\n".join([EVENT_HEADER, *lines])


def counts(spark, root):
    name = workspace.database_for(root)
    return [spark.table(f"`{name}`.{t}").count() for t in ("raw_events", "raw_alerts")]


@pytest.fixture(scope="module")
def stored(spark, small, tmp_path_factory):
    files = [(r.path, r.content) for r in read_table(spark, small, "landed_files").collect()]
    return landing(tmp_path_factory.mktemp("stored"), files)


def test_daily_summary_follows_the_folder(spark, tmp_path):
    header = "id,price,event_ts,event_id"
    alert = "alerts/event_dt=2026-03-01/a.csv", "id,event_id,z_score\n1,e1,3.5\n1,e1,3.5\n9,e9,4.0"

    def quotes(name, *lines, day=1):
        return f"raw_output/event_dt=2026-03-0{day}/{name}.csv", "\n".join([header, *lines])

    root = landing(tmp_path, [alert, quotes("a", "1,5.0,2026-03-01T10:00:00Z,e1", "1,7.0,2026-03-01T09:00:00Z,e2"),
                              quotes("b", "2,,2026-03-02T10:00:00Z,e3", day=2)])
    warehouse = f"{tmp_path}/warehouse"

    def table():
        return sorted((r.id, r.event_dt.day, *r[2:]) for r in summary.live_daily_summary(spark, root, warehouse, 1).collect())

    quiet, only_alert = (2, 2, 1, 0, None, None, None, None), (9, 1, 0, 1, None, None, None, 4.0)
    assert table() == [(1, 1, 2, 1, 5.0, 7.0, 5.0, 3.5), quiet, only_alert]
    add_files(root, [quotes("late", "1,6.0,2026-03-01T11:00:00Z,e4", "1,5.0,2026-03-01T10:00:00Z,e1")])
    assert table() == [(1, 1, 3, 1, 5.0, 7.0, 6.0, 3.5), quiet, only_alert] == table()


def test_archive_keeps_text_and_numbers(spark, tmp_path):
    rows = [(1, ' a,"b"\nc\\ ', "é", 0.1, None, 1e-7, None, 3.0, float("inf")), (2, "", None, None, None, None, None, None, None)]
    quotes = spark.createDataFrame(rows, ingest.QUOTE_SCHEMA)
    ingest.append_csv(quotes, f"{tmp_path}/a")
    ingest.append_csv(quotes, f"{tmp_path}/a")
    found = sorted(map(tuple, ingest.read_csv_archive(spark, f"{tmp_path}/a").collect()), key=lambda r: r[0])
    assert found == [rows[0]] * 2 + [(2, *[None] * 8)] * 2


def test_hourly_bars(spark):
    quotes = spark.sql("""select * from values
        (1, timestamp'2026-03-01 10:05:00', timestamp'2026-03-01 10:06:00', 5d),
        (1, timestamp'2026-03-01 10:05:00', timestamp'2026-03-01 10:07:00', 5d),
        (1, timestamp'2026-03-01 10:59:59', timestamp'2026-03-02 00:00:00', 4d),
        (1, timestamp'2026-03-01 10:30:00', timestamp'2026-03-01 10:31:00', 9d),
        (1, timestamp'2026-03-01 11:00:00', timestamp'2026-03-01 11:01:00', double('NaN')),
        (2, null, timestamp'2026-03-01 11:01:00', 1d) t(id, last_updated, polled_at, price)""")
    alerts = spark.sql("""select * from values (1, timestamp'2026-03-01 10:30:00', 'a'), (1, timestamp'2026-03-01 10:30:00', 'a'),
        (1, timestamp'2026-03-01 11:30:00', 'b') t(id, event_ts, event_id)""")
    row, = reports.hourly_price_bars(quotes, alerts).collect()
    assert tuple(row)[2:] == (5.0, 9.0, 4.0, 4.0, 3, 1)


def test_alert_without_a_price_is_not_consistent(spark):
    alerts = spark.sql("""select 'a' alert_id, 'e' event_id, cast(null as double) curr_price, '[1.0, 1.0]' past_prices,
        1d mean, 0d std, 0d z_score""")
    row = review.review.verify_alert_stats(alerts).first()
    assert row.z_calc is None and not row.consistent


def test_jobs_need_a_shared_folder():
    class Unset:
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: default)})
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_run_dir(Unset, "x")
