"""Conversations rebuilt from messages that quote each other.

Each line of a message has a quote level, its number of leading ">" marks. The lines of a
level form a passage, which is normalised and hashed. A message replies to the latest earlier
one whose own words it quotes at level one; where messages say the same, the passage that both
quote one level deeper tells them apart. If only some lines are quoted, a line of 20 or more
characters is enough. Replies are then followed to the first message, which gives every
message its conversation and place in it, and the quotes are dropped.

Those who say a passage and those who quote it are put in one order of time, where the last
message that said it is carried forward. So no pairs arise however often a passage is repeated,
and a passage that fills several tasks is carried on from one to the next.

Messages need message_id, sent (any order of time) and text. Defined results: a message
without quotes, or with quotes of unknown origin, starts a conversation. Null and empty
texts have nothing to quote. Rows without a message_id are left out; of rows that repeat
one, the first in order of time and text counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.shared import let, save_table

MARKS = r"^\s*(?:>\s?)+"
LINE_CHARS = 20


def normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def quote_lines(text: Column) -> Column:
    """Lines of text as (level, line), without their quote marks."""
    def line(raw: Column) -> Column:
        marks = F.regexp_extract(raw, MARKS, 0)
        return F.struct((F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"),
                        F.substring(raw, F.length(marks) + 1, F.lit(2**31 - 1)).alias("line"))
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line)


def _passage(lines: Column, level: int) -> Column:
    return normalised(F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level),
                                               lambda x: x["line"]), " "))


def _keys(lines: Column, level: int) -> Column:
    """(strength, hash) of what a message says at a level: with context, whole, line by line."""
    def keys(own: Column) -> Column:
        deeper = _passage(lines, level + 1)
        parts = F.filter(F.transform(F.filter(lines, lambda x: x["level"] == level),
                                     lambda x: normalised(x["line"])), lambda x: F.length(x) >= LINE_CHARS)
        whole = F.array(F.struct(F.lit(3).alias("strength"), F.md5(F.concat_ws("\n>", own, deeper)).alias("key")),
                        F.struct(F.lit(2).alias("strength"), F.md5(own).alias("key")))
        single = F.transform(F.array_distinct(parts), lambda x: F.struct(
            F.lit(1).alias("strength"), F.md5(x).alias("key")))
        return F.when(own == "", F.array().cast("array<struct<strength:int,key:string>>")).otherwise(
            F.concat(whole, single))
    return let(_passage(lines, level), keys)


def _latest_sources(uses: DataFrame) -> DataFrame:
    """k, at and source (the latest earlier at that said k) of the rows of uses that quote k.

    uses has k, at and said: whether the message at that place says k or quotes it.
    """
    dealt = save_table(uses.repartitionByRange("k", "at", "said").withColumn(
        "part", F.spark_partition_id()), "passages")
    source = F.when(F.col("said"), F.col("at"))
    so_far = Window.partitionBy("k", "part").orderBy("at", "said").rowsBetween(Window.unboundedPreceding, 0)
    # Only the first passage of a part can have begun in an earlier one, so these tables have
    # few rows for each part.
    first = dealt.groupBy("part").agg(F.min("k").alias("k")).select("k").distinct()
    before = Window.partitionBy("k").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.join(F.broadcast(first), "k").groupBy("k", "part").agg(F.max(source).alias("last"))
               .select("k", "part", F.max("last").over(before).alias("carried")).where("carried IS NOT NULL"))
    return (dealt.withColumn("latest", F.last(source, ignorenulls=True).over(so_far)).where("NOT said")
            .join(F.broadcast(carried), ["k", "part"], "left")
            .select("k", "at", F.coalesce("latest", "carried").alias("source")).where("source IS NOT NULL"))


def find_parents(messages: DataFrame) -> DataFrame:
    """message_id, sent, own (text without quotes) and parent (message_id or null)."""
    first = F.min(F.struct(messages["sent"], messages["text"])).alias("m")
    lines = save_table(messages.where(messages["message_id"].isNotNull())
                       .groupBy(messages["message_id"]).agg(first)
                       .select("message_id", F.struct("m.sent", "message_id").alias("at"),
                               quote_lines(F.col("m.text")).alias("lines")), "messages")
    said = lines.select(F.explode(_keys(F.col("lines"), 0)).alias("k"), "at", F.lit(True).alias("said"))
    quoted = lines.select(F.explode(_keys(F.col("lines"), 1)).alias("k"), "at", F.lit(False).alias("said"))
    best = (_latest_sources(said.unionAll(quoted)).groupBy(F.col("at.message_id").alias("message_id"))
            .agg(F.max(F.struct("k.strength", "source")).alias("best")))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    return lines.join(best, "message_id", "left").select(
        "message_id", "at.sent", F.regexp_replace(own, r"^\s+|\s+$", "").alias("own"),
        F.col("best.source.message_id").alias("parent"))


def build_conversations(messages: DataFrame) -> DataFrame:
    """message_id, conversation (its first message), depth, parent, sent and text without quotes.

    Within a conversation, messages sorted by depth and sent come in the order of replies.
    """
    linked = save_table(find_parents(messages), "replies")
    # each round doubles the number of replies a message has been followed back; messages
    # that have reached the first one are only looked up from then on
    moving = linked.where("parent IS NOT NULL").select(
        "message_id", F.col("parent").alias("top"), F.lit(1).cast("long").alias("depth"))
    done = linked.where("parent IS NULL").select(
        "message_id", F.col("message_id").alias("top"), F.lit(0).cast("long").alias("depth"))
    while not moving.isEmpty():
        above = moving.unionAll(done.where("depth > 0")).select(
            F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        joined = save_table(moving.join(above, "top", "left").select(
            "message_id", F.coalesce("higher", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("moved")), "steps")
        moving = joined.where("moved").drop("moved")
        done = done.unionAll(joined.where("NOT moved").drop("moved"))
    return linked.join(done, "message_id").select(
        "message_id", F.col("top").alias("conversation"), "depth", "parent", "sent",
        F.col("own").alias("text"))
