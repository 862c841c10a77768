"""Rebuilding conversations from messages that quote each other.

Messages quote earlier ones with lines that begin with ``>``, once for each level. Quoted
passages are split off by level and hashed after normalising, as a whole and by paragraph and line, as
most answers quote only a part. Joined to the same hashes of what messages say themselves, they name
the message that is answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUOTE = r"^[ \t]*((?:>[ \t]*)*)(.*)$"


def _normalised(text: Column) -> Column:
    """Letters and digits in lower case, so that new line breaks and spacing don't matter."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def passages(messages: DataFrame) -> DataFrame:
    """Every message's lines gathered into passages of one quote level.

    Returns the message's conv_id and turn, the passage's number, its level (0 for the
    message's own words) and its text without quote marks.
    """
    parts = F.transform(
        F.split("text", "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), "[^>]", "")).alias("level"),
            F.regexp_extract(line, QUOTE, 2).alias("line"),
        ),
    )
    joined = F.aggregate(
        parts,
        F.array().cast("array<struct<level:int,text:string>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["level"] == x["level"]),
            F.concat(
                F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        x["level"].alias("level"),
                        F.concat_ws("\n", F.try_element_at(done, F.lit(-1))["text"], x["line"]).alias("text"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(F.struct(x["level"].alias("level"), x["line"].alias("text"))))),
    )
    return messages.select("conv_id", "turn", F.posexplode(joined).alias("passage", "x")).select(
        "conv_id", "turn", "passage", "x.level", "x.text"
    )


def _parts(text: Column) -> Column:
    """A passage with its paragraphs and lines, normalised."""
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"))
    return F.array_distinct(F.transform(parts, _normalised))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Put messages in reply order and take their quotations out.

    An answer's turn is always larger than its original's, so rows sorted by turn have
    every answer behind what it answers.

    ``messages`` has conv_id, turn, role and text. A message answers the latest earlier one of
    its conversation from whose own words it quotes a passage, paragraph or line at the first level; of a quotation, the
    longest part that is found decides. Returns
    conv_id, turn, role, text without quoted lines, reply_to (a turn, or null if nothing
    is quoted or the original isn't there), quotes (quoted passages of any level) and
    linked (those found in an earlier message). Null texts stay null; rows without
    conv_id or turn are returned without links. Rows that repeat a turn answer alike.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    said = passages(messages.select("conv_id", "turn", "text").distinct())
    said = said.select("conv_id", "turn", "passage", "level", F.explode(_parts(F.col("text"))).alias("plain"))
    said = said.where("plain <> '' and conv_id is not null and turn is not null").withColumn("hash", F.xxhash64("plain"))
    # An as-of join on the hash: a passage repeated a thousand times is no thousand pairs.
    earlier = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    own = F.when(F.col("level") == 0, F.col("turn"))
    links = (
        said.withColumn("original", F.last(own, ignorenulls=True).over(earlier))
        .where("level > 0")
        .groupBy("conv_id", "turn", "passage", "level")
        .agg(F.max(F.when(F.col("original").isNotNull(), F.struct(F.length("plain"), "original")))["original"].alias("original"))
        .groupBy("conv_id", "turn")
        .agg(
            F.max(F.when(F.col("level") == 1, F.col("original"))).alias("reply_to"),
            F.count("*").alias("quotes"),
            F.count("original").alias("linked"),
        )
    )
    lines = F.filter(F.split("text", "\r?\n"), lambda line: ~line.rlike(r"^[ \t]*>"))
    return messages.withColumn("text", F.array_join(lines, "\n")).join(links, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "text", "reply_to",
        F.coalesce("quotes", F.lit(0)).alias("quotes"), F.coalesce("linked", F.lit(0)).alias("linked"),
    ).orderBy("conv_id", "turn")
