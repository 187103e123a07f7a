"""Conversations as training text with a loss mask, in Spark expressions only.

A conversation's rows are collected as structs and sorted; neighbours of the same
role become one turn. The template is

    <|turn|>role<|says|>text<|part|>text<|end|>

where ``<|part|>`` stands between merged texts. Strings in a text that would act
as control strings, here or in common chat templates, get a backslash after their
first character, and one backslash more where they have some already, so that
reading the text back restores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, PART, END = "<|turn|>", "<|says|>", "<|part|>", "<|end|>"
#: What follows the first character of a control string: own marks, sentence marks, instruction and system brackets.
REST = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){REST}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){REST}", "$1$2$3")


def format_chats(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments``, an array of ``text`` and ``loss``.

    The segments' texts after each other are the formatted conversation; ``loss``
    marks the texts of ``learned_role``. Rows with equal ``turn`` follow by role
    and text, rows without a turn come first; null texts and roles are empty. Each
    repeated row is a turn of its own. Rows with a null ``conv_id`` form one
    conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def spoken(turn: Column, i: Column) -> Column:
        goes_on = (i > 0) & (F.get(F.col("said"), i - 1)["role"] == turn["role"])
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(TURN), escape(turn["role"]), F.lit(SAYS))
        return F.array(segment(F.when(F.coalesce(goes_on, F.lit(False)), PART).otherwise(opening), F.lit(False)), segment(escape(turn["text"]), turn["role"] == learned_role))

    return chats.select("conv_id", F.concat(F.flatten(F.transform("said", spoken)), F.array(segment(F.lit(END), F.lit(False)))).alias("segments"))


def formatted_text(segments: Column | str) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The roles and texts that a formatted conversation was made from, merged ones apart."""
    blocks = F.split(text, r"<\|end\|>", -1)

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring(block, F.lit(len(TURN) + 1), F.length(block)), SAYS, 1))
        parts = F.split(F.element_at(F.split(block, r"<\|says\|>", 2), 2), r"<\|part\|>", -1)
        return F.transform(parts, lambda part: F.struct(role.alias("role"), unescape(part).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: counts and digests of the turns and of the text under the loss mask."""
    chats = format_chats(turns).withColumn("text", formatted_text("segments")).withColumn("turns", read_turns(F.col("text")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.withColumn("learned", learned).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
