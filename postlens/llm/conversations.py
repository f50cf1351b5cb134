"""Chat training texts from reply trees.

Messages name the message they answer. Every path from a first message to a message
without answers is a branch; the best branches of a conversation become one text each.
Paths are followed by joining the table of ancestors with itself: each join doubles the
distance, so a path of a thousand messages takes ten.

A turn is written ``<turn role>text</turn>``. Inside roles and texts, ``\\``, ``<`` and
``>`` are written as ``\\s``, ``\\l`` and ``\\g``, so no text can imitate the marks and every
text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.common import saved

_ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def linear_messages(turns: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, text)`` as messages that each answer the one before.

    Turns with the same or no number follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id"))
    return numbered.withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)).withColumn("score", F.lit(0.0))


def branches(messages: DataFrame, best: int) -> DataFrame:
    """``conv_id``, ``leaf_id``, ``message_id`` and ``depth`` of the ``best`` branches of each tree by total score."""
    node = ["conv_id", "message_id"]
    known = messages.select("conv_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    level = saved(
        messages.withColumn("up", F.col("parent_id")).join(known, ["conv_id", "up"], "left").select(
            *node, F.when(F.col("known"), F.col("up")).alias("up"),
            F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("depth"),
        ),
        "ancestors",
    )
    levels = []
    parents = level.select("conv_id", F.col("up").alias("message_id")).where("message_id is not null").distinct()
    leaves = level.select(*node).join(parents, node, "left_anti")
    done, rising = level.where("up is null"), level.where("up is not null")
    longest = messages.count()
    # A path that is longer than all messages together goes round in a circle.
    while 2 ** len(levels) <= longest and not rising.isEmpty():
        levels.append(rising)
        above = done.unionByName(rising).select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("steps"))
        moved = saved(
            rising.join(above, ["conv_id", "up"]).select(
                *node, F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("depth") + F.col("steps")).alias("depth")
            ),
            "ancestors",
        )
        done, rising = done.unionByName(moved.where("up is null")), moved.where("up is not null")
    level = done
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("total"), "message_id"))
    chosen = leaves.join(level, node).withColumn("rank", rank).where(F.col("rank") <= best)
    path = chosen.select("conv_id", F.col("message_id").alias("leaf_id"), "message_id")
    for ancestors in reversed(levels):
        up = path.join(ancestors.select(*node, "up"), node)
        path = saved(path.unionByName(up.select("conv_id", "leaf_id", F.col("up").alias("message_id"))), "paths")
    return path.join(level.select(*node, "depth"), node)


def format_conversations(messages: DataFrame, best: int = 1, learned_role: str = "assistant") -> DataFrame:
    """One training text for each of the ``best`` branches of every conversation.

    ``messages`` has ``conv_id``, ``message_id`` (unique in a conversation), ``parent_id``,
    ``role``, ``text`` and ``score``. Branches rank by the sum of their scores, then by
    their last message; a null score is 0, null roles and texts are empty, and a message
    whose parent is missing starts a tree. Messages that answer each other in a circle are
    left out. Null is a ``conv_id`` like any other: its messages form one conversation.
    ``loss_spans`` gives start (from 0) and length, in characters of
    ``formatted``, of the texts to learn: those of ``learned_role``.
    """
    # Joins match a struct that holds null, but not null itself.
    messages = messages.withColumn("conv_id", F.struct("conv_id"))
    role, text = (escape(F.coalesce(F.col(name).cast("string"), F.lit(""))) for name in ("role", "text"))
    head = F.concat(F.lit("<turn "), role, F.lit(">"))
    parts = messages.select("conv_id", "message_id", head.alias("head"), text.alias("body"), F.coalesce(F.col("role") == learned_role, F.lit(False)).alias("learned"))
    turns = branches(messages, best).join(parts, ["conv_id", "message_id"]).withColumn("turn", F.concat("head", "body", F.lit("</turn>")))
    before = Window.partitionBy("conv_id", "leaf_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("start", F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0)) + F.char_length("head"))
    row = F.struct("depth", "turn", "learned", "start", F.char_length("body").cast("long").alias("length"))
    ordered = placed.groupBy("conv_id", "leaf_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return ordered.select(
        "conv_id.conv_id", "leaf_id",
        F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda x: x.learned), lambda x: F.struct(x.start.alias("start"), x.length.alias("length"))).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and the learned text of formatted conversations, as ``conv_id``, ``turns(role, text)`` and ``learned``."""
    written = F.filter(F.split("formatted", "<turn "), lambda _, place: place > 0)
    turns = F.transform(written, lambda x: F.struct(
        unescape(F.substring_index(x, ">", 1)).alias("role"),
        unescape(F.substring_index(F.split(x, ">")[1], "<", 1)).alias("text"),
    ))
    learned = F.transform("loss_spans", lambda x: unescape(F.substring(F.col("formatted"), (x.start + 1).cast("int"), x.length.cast("int"))))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` and sum up what reading the result back gives."""
    back = read_back(format_conversations(linear_messages(turns)))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
