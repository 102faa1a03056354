"""Stored listing API responses, flattened into one quote row per listed coin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.schemas import LISTING_BODY, MEASURES


def flatten_listings(responses: DataFrame, currency: str = "USD") -> DataFrame:
    """One row per element of each parseable body's ``data`` array.

    id, name and symbol come from the element; the six measures from its quote entry
    under exactly ``currency``. A missing entry, NULL quote or absent field gives NULL
    and the row stays. Unparseable bodies or bodies without data give no rows.
    """
    body = F.from_json(F.col("body"), LISTING_BODY,
                       {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"})
    coins = (responses
             .select("response_id", F.explode(body["data"]).alias("c")))
    entry = F.try_element_at(F.col("c.quote"), F.lit(currency))
    return coins.select(
        "response_id",
        F.col("c.id").alias("id"),
        F.col("c.name").alias("name"),
        F.col("c.symbol").alias("symbol"),
        *[entry[m].alias(m) for m in MEASURES],
    )
