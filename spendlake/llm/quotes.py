"""Conversations in reply order, with quoted text replaced by links.

Messages quote earlier ones with ``>`` marks, nested for older text. Every quoted
passage is normalised and hashed, line by line and, since mail programs wrap
quotes anew, sentence by sentence over its line breaks. It belongs to the latest
earlier message of the conversation that wrote the same. A message answers the latest
message that it quotes directly, and following those links upwards gives its place
in the conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.tasks import settle

_MARKS = r"^(?:[ \t]*>)+"


def _level(line: F.Column) -> F.Column:
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))


def _bare(line: F.Column) -> F.Column:
    """A line without marks, letter case and differences in white space."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def _pieces(lines: F.Column) -> F.Column:
    """Hashes of all filled lines of a passage, and of its sentences whatever lines they stand on."""
    bare = F.filter(F.transform(lines, _bare), lambda x: x != "")
    sentences = F.filter(F.split(F.array_join(bare, " "), r"(?<=[.!?])\s+"), lambda x: x != "")
    return F.array_distinct(F.transform(F.concat(bare, sentences), lambda x: F.xxhash64(x)))


def _filled(line: F.Column) -> F.Column:
    return F.regexp_replace(line, _MARKS, "").rlike(r"\S")


def link_quotes(messages: DataFrame) -> DataFrame:
    """Every message's conv_id, turn, role, text without quotes, and its links.

    ``messages`` has conv_id, turn, role and text. Further columns: ``n_quoted``
    lines, ``n_linked`` different lines or sentences of them found in an earlier turn, ``reply_to`` (a turn, null
    for an opening message) and ``path`` (the turns from the opening message to this one;
    ordering by it puts every reply below what it answers). Null texts stay null.
    A turn given twice counts as one message for links, and each row is returned.
    Messages without conversation or turn have no links.
    """
    lines = F.split(F.col("text"), "\r?\n")
    own = F.filter(lines, lambda x: _level(x) == 0)
    quoted = F.filter(lines, lambda x: (_level(x) > 0) & _filled(x))
    rows = messages.select("conv_id", "turn", "role", "text")

    wrote = rows.select("conv_id", "turn", F.explode(_pieces(own)).alias("piece"), F.col("turn").alias("source")).distinct()
    quotes = (
        rows.withColumn("level", F.explode(F.array_distinct(F.transform(quoted, _level))))
        .select("conv_id", "turn", "level", F.explode(_pieces(F.filter(quoted, lambda x: _level(x) == F.col("level")))).alias("piece"))
        .distinct()
    )
    # The latest message before each quote that wrote the same, found without pairing all of them.
    before = Window.partitionBy("conv_id", "piece").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    links = settle(
        wrote.unionByName(quotes, allowMissingColumns=True)
        .withColumn("source", F.last("source", ignorenulls=True).over(before))
        .where("level is not null and source is not null")
        .groupBy("conv_id", "turn")
        .agg(F.countDistinct("piece").alias("n_linked"), F.max(F.struct(-F.col("level"), "source")).alias("latest"))
        .select("conv_id", "turn", "n_linked", F.col("latest.source").alias("reply_to"))
    )
    linked = (
        rows.join(links, ["conv_id", "turn"], "left")
        .withColumn("n_quoted", F.coalesce(F.size(quoted), F.lit(0)).cast("long"))
        .withColumn("n_linked", F.coalesce("n_linked", F.lit(0)))
        .withColumn("text", F.trim(F.array_join(own, "\n")))
    )
    return linked.join(_paths(links), ["conv_id", "turn"], "left").withColumn(
        "path", F.coalesce("path", F.array("turn"))
    )


def _paths(links: DataFrame) -> DataFrame:
    """(conv_id, turn, path) of every reply; each turn of the loop doubles the ancestors known."""
    known = settle(links.select("conv_id", "turn", F.array("reply_to", "turn").alias("path")))
    while True:
        above = known.select("conv_id", F.col("turn").alias("top"), F.col("path").alias("more"))
        longer = known.withColumn("top", F.col("path")[0]).join(above, ["conv_id", "top"], "left")
        if longer.where("more is not null").isEmpty():
            return known
        path = F.concat(F.coalesce("more", F.array("top")), F.slice("path", F.lit(2), F.size("path")))
        known = settle(longer.select("conv_id", "turn", path.alias("path")))
