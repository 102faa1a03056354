"""Topic encoding round trip, listing flattening, list text, quantiles."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tickwatch.operators import calibrate
from tickwatch.plans import calibration, ingest
from tickwatch.schemas import QUOTE_SCHEMA
from tickwatch.sources.listings import flatten_listings
from tickwatch.sources import messages
from tickwatch.sources.messages import decode_quotes, encode_messages

QUOTE_COLS = [f.name for f in QUOTE_SCHEMA.fields]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    return os.path.join(data_root(), request.param)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_encode_then_decode_gives_the_row_back(spark, data):
    quotes = spark.read.parquet(f"{data}/quote_snapshots.parquet").select(*QUOTE_COLS)
    msgs = encode_messages(quotes)
    back = F.from_json(F.col("value").cast("string"), QUOTE_SCHEMA, {"allowNonNumericNumbers": "true"})
    rows = msgs.select("key", back.alias("b")).collect()
    originals = quotes.collect()
    assert len(rows) == len(originals)
    for (key, decoded), orig in zip(rows, originals):
        for c in QUOTE_COLS:
            assert same(decoded[c], orig[c]), (c, decoded[c], orig[c])
        want_key = None if orig.symbol in (None, "") else orig.symbol.encode("utf-8")
        assert (bytes(key) if key is not None else None) == want_key


def test_flatten_listings_matches_python_json(spark, data):
    table = spark.read.parquet(f"{data}/listing_responses.parquet")
    want = []
    for r in table.collect():
        try:
            body = json.loads(r.body)
        except (ValueError, TypeError):
            continue
        items = body.get("data") if isinstance(body, dict) else None
        if not isinstance(items, list):
            continue
        for c in items:
            quote = (c.get("quote") or {}).get("EUR") or {}
            want.append((r.response_id, c.get("id"), c.get("symbol"), quote.get("price")))
    got = [(r.response_id, r.id, r.symbol, r.price) for r in flatten_listings(table, "EUR").collect()]
    key = lambda t: tuple(str(x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_quantile_ranks_within_bound(spark):
    path = os.path.join(data_root(), "sf0.01")
    z = calibration.rolling_zscore(spark, path).where(F.col("zscore").isNotNull())
    values = sorted(r.zscore for r in z.collect())
    n = len(values)
    for r in calibration.z_quantiles(spark, path).collect():
        target = math.ceil(r.p * n)
        lo = values.index(r.z) + 1
        hi = n - values[::-1].index(r.z)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n or lo <= target + 0.001 * n <= hi + 0.002 * n


def test_backfill_appends_by_event_date(spark):
    path = os.path.join(data_root(), "sf0.001")
    out = ingest.backfill_events(spark, path)
    quotes = spark.read.parquet(f"{path}/quote_snapshots.parquet")
    assert out.count() == quotes.count()
    assert out.select(F.count_distinct("processing_time")).first()[0] == 1
    assert out.where(F.to_date("event_ts") != F.col("event_dt")).count() == 0


class Recorder:
    """Stands for a reader or writer and keeps what it is told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        self.told["format"] = name
        return self

    def options(self, **given):
        self.told |= given
        return self

    def load(self):
        return self.told

    def save(self):
        self.told["saved"] = True


def test_topic_is_read_from_the_start_with_the_login():
    """The login is made up for the test."""
    session = type("Session", (), {"readStream": Recorder()})
    told = messages.kafka_source(session, "host:9092", "quotes", "me", 'se"c\\ret', max_offsets=7)
    assert told == {
        "format": "kafka", "kafka.bootstrap.servers": "host:9092", "subscribe": "quotes", "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "7", "kafka.security.protocol": "SASL_SSL", "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required "
                                  r'username="me" password="se\"c\\ret";'}


def test_quotes_are_published_as_keyed_messages(monkeypatch):
    writer = Recorder()
    monkeypatch.setattr(messages, "encode_messages", lambda quotes: type("Messages", (), {"write": writer}))
    messages.kafka_sink(None, "host:9092", "quotes")
    assert writer.told == {"format": "kafka", "kafka.bootstrap.servers": "host:9092", "topic": "quotes", "saved": True}
