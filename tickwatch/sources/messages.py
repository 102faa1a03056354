"""Quote topic messages: decoding into events, encoding quotes, and the topic connector.

A message carries the UTF-8 symbol as key and one flat quote as UTF-8 JSON value.
The same decoding serves a stored copy of the topic (batch) and a live subscription
(Structured Streaming), so replays and the running detector see identical events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.ids import event_id_col
from tickwatch.schemas import QUOTE_FIELDS, QUOTE_SCHEMA

# JSON reading options: ISO times with a zone, NaN tokens allowed.
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}

QUOTE_COLUMNS = [name for name, _ in QUOTE_FIELDS]


def decode_quotes(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Bytes to typed quote columns; last_updated becomes event_ts, plus event_id.

    A NULL or unparseable value gives NULL in every quote column; the row stays, and
    its event_id is the hash of the empty string.
    """
    parsed = F.from_json(F.col("value").cast("string"), QUOTE_SCHEMA, JSON_OPTIONS)
    quote = [parsed[name].alias("event_ts" if name == "last_updated" else name)
             for name in QUOTE_COLUMNS]
    kept = [c for c in keep if c in messages.columns]
    out = messages.select(*kept, *quote)
    return out.withColumn("event_id", event_id_col("id", "price", "event_ts"))


def with_fault(messages: DataFrame, metric: str = "percent_change_1h") -> DataFrame:
    """messages with reason: why the detector cannot use a message, NULL if it can."""
    text = F.col("value").cast("string")
    quote = F.from_json(text, QUOTE_SCHEMA, JSON_OPTIONS)
    # read as the only element of a list, so that anything after the object shows
    objects = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    whole = (F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull() & text.rlike(r"\}\s*\z")
    return messages.withColumn(
        "reason", F.when(F.coalesce(F.length("value"), F.lit(0)) == 0, "no value")
        .when(~F.coalesce(whole, F.lit(False)), "unreadable")
        .when(quote["id"].isNull(), "no id")
        .when(quote["last_updated"].isNull(), "no event time")
        .when(quote[metric].isNull() | F.isnan(quote[metric]), "no metric"))


def message_key(symbol: Column) -> Column:
    """Topic key: the symbol's UTF-8 bytes, NULL when missing or empty."""
    return F.nullif(symbol, F.lit("")).cast("binary")


def encode_messages(quotes: DataFrame) -> DataFrame:
    """Flat quotes as (key, value) messages; NULL fields are kept as JSON null."""
    value = F.to_json(F.struct(*[F.col(c) for c in QUOTE_COLUMNS]),
                      {"ignoreNullFields": "false",
                       "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return quotes.select(message_key(F.col("symbol")).alias("key"),
                         value.cast("binary").alias("value"))


def kafka_options(servers: str, username: str | None = None, password: str | None = None) -> dict[str, str]:
    """Connection options for a SASL_SSL/PLAIN secured cluster, or a plain one without a login."""
    opts = {"kafka.bootstrap.servers": servers}
    if username is not None:
        login = {k: v.replace("\\", r"\\").replace('"', r'\"') for k, v in (("username", username), ("password", password or ""))}
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required "
                                      + " ".join(f'{k}="{v}"' for k, v in login.items()) + ";",
        })
    return opts


def kafka_source(spark: SparkSession, servers: str, topic: str, username: str | None = None,
                 password: str | None = None, starting_offsets: str = "earliest",
                 max_offsets: int = 5_000_000) -> DataFrame:
    """Subscribe to the quote topic from the earliest offset (needs the Kafka connector).

    A micro-batch takes at most max_offsets messages, so a backlog is worked off in parts.
    """
    return spark.readStream.format("kafka").options(
        **kafka_options(servers, username, password), subscribe=topic, startingOffsets=starting_offsets,
        maxOffsetsPerTrigger=str(max_offsets)).load()


def kafka_sink(quotes: DataFrame, servers: str, topic: str, username: str | None = None,
               password: str | None = None) -> None:
    """Publish quotes, one message per quote keyed by symbol so a coin stays on one partition."""
    encode_messages(quotes).write.format("kafka").options(
        **kafka_options(servers, username, password), topic=topic).save()
