"""Training examples from conversations: one for every assistant turn.

An example has all preceding turns as its context and only the reply as its
target. A turn is written as ``<s>role``, a line break, its text and ``</s>``.
Where a text itself holds ``<s>`` or ``</s>``, a backslash after the ``<``
keeps it from being read as a mark; texts that hold such backslashes get one
more, so every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLY_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<\\$1$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?s>)", "<$1$2")


def _role_out(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def training_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per assistant turn, and one for what follows the last of them.

    Columns: ``conv_id``, ``example`` (from 0), ``context``, ``target``, ``closing``.
    The three texts in a row are the example; only ``target`` is trainable.
    Turns that no reply follows, or a conversation without any, make a last
    example whose target is null, so that nothing is lost. Turns are ordered by
    number, then role and text; repeated rows are repeated turns. A null text
    or role counts as empty. Rows without a conversation are one conversation.
    """
    blank = F.lit("")
    body = escaped(F.coalesce(F.col(text), blank))
    head = F.concat(F.lit("<s>"), _role_out(F.coalesce(F.col(role), blank)), F.lit("\n"))
    reply = F.coalesce(F.col(role) == REPLY_ROLE, F.lit(False))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), blank).alias("role"), body.alias("body"), head.alias("head"), reply.alias("reply")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("turns", i - 1)["reply"])
    trailing = ~F.element_at("turns", -1)["reply"]
    ends = F.concat(replies, F.when(trailing, F.array(F.size("turns") + 1)).otherwise(F.array().cast("array<int>")))
    each = talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    said = F.concat_ws("", F.transform(F.slice("turns", F.lit(1), F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit("</s>"))))
    last = F.get("turns", F.col("end") - 1)
    return each.select(
        "conv_id", "example", F.concat(said, F.coalesce(last["head"], blank)).alias("context"), last["body"].alias("target"),
        F.when(last["body"].isNotNull(), F.lit("</s>")).otherwise("").alias("closing"))


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples say, one row per conversation: ``turns`` (role, text), ``targets`` (texts) and ``formatted_chars``.

    The last example of a conversation holds all its turns.
    """
    whole = F.concat("context", F.coalesce("target", F.lit("")), "closing")
    read = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("whole"), F.sum(F.char_length(whole).cast("long")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", "target")))).alias("targets"))
    parts = F.slice(F.split("whole", "</s>", -1), F.lit(1), F.size(F.split("whole", "</s>", -1)) - 1)

    def turn(part: Column) -> Column:
        line = F.instr(part, "\n")
        return F.struct(_role_in(F.substring(part, F.lit(4), line - 4)).alias("role"), unescaped(F.substring(part, line + 1, F.char_length(part))).alias("text"))

    return read.select("conv_id", F.transform(parts, turn).alias("turns"), F.transform("targets", lambda t: unescaped(t["target"])).alias("targets"), "formatted_chars")
