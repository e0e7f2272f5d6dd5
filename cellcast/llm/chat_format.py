"""Training conversations from reply trees.

Where people answer a prompt several times, the messages form a tree. Every
path from the root to a leaf is a possible conversation; the paths are ranked
by the scores of their messages, and the best become training text. Paths are
found by self-joins that double their reach each time, on message numbers
alone; texts are moved once, when a tree's chosen paths are put together.

A formatted conversation is a sequence of turns::

    <|turn|>role<|text|>text<|end|>

Control strings of this and of other common templates can't be smuggled in
by a role or text: a backslash goes into every one that stands there, and is
taken out again when the conversation is read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.sources.shipping import ship_package
from cellcast.sources.workspace import stage_table

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The role whose texts a model is trained to write.
TRAINED_ROLE = "assistant"
# What control strings begin with: any <|name|>, and <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS>>)")

FORMATTED = "formatted string, loss_spans array<struct<start: long, end: long>>"


def escape(text: str) -> str:
    """The text with one more backslash in each control string; never holds a control string."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def format_turns(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's turns (role, text) as one string, and the spans that count towards the loss.

    Spans are code points of the string, the end exclusive, and cover the
    escaped texts of the trained role. A NULL role or text counts as empty.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, END)
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation, as they were before."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, text = turn.removesuffix(END).split(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def choose_paths(replies: DataFrame, paths: int = 1) -> DataFrame:
    """The best root-to-leaf paths of every reply tree.

    ``replies`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``. A
    path's score is the sum over its messages, NULL counting as 0; ties go to
    the smaller leaf. A message whose parent is NULL or missing is a root;
    messages that only lead round in a circle are in no path. Rows without a
    tree or message number are left out, and of several rows with the same
    numbers the one with the smallest parent stays.

    Each self-join doubles the reach of all messages, so a path of a thousand
    messages takes ten. Columns: ``tree_id``, ``rank`` (from 1), ``depth`` (from
    1 at the root) and ``message_id``.
    """
    key = ["tree_id", "message_id"]
    known = replies.where("tree_id IS NOT NULL AND message_id IS NOT NULL").groupBy(*key).agg(
        F.min(F.struct(F.col("parent_id").isNull().alias("last"), "parent_id", "score")).alias("m")
    )
    known = known.select(*key, "m.parent_id", F.coalesce("m.score", F.lit(0)).cast("double").alias("score"))
    present = known.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    reach = known.join(present, ["tree_id", "parent_id"], "left").select(*key, "up", "score", F.lit(1).cast("long").alias("depth"))
    reaches = [stage_table(reach, "replies")]
    most = max(reaches[0].count(), 1)
    done = [reaches[0].where("up IS NULL")]
    # Each round looks twice as far up: ``up`` is the first message beyond what score and depth cover. Messages that
    # have reached their root are done, and only serve those further down.
    for _ in range(math.ceil(math.log2(most)) + 1):
        going = reaches[-1].where("up IS NOT NULL")
        if going.isEmpty():
            break
        above = reduce(DataFrame.unionByName, done, going).select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("score").alias("_score"), F.col("depth").alias("_depth")
        )
        further = going.join(above, ["tree_id", "up"]).select(
            *key, F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score"), (F.col("depth") + F.col("_depth")).alias("depth")
        )
        reaches.append(stage_table(further, "replies"))
        done.append(reaches[-1].where("up IS NULL"))
    parents = reaches[0].where("up IS NOT NULL").select("tree_id", F.col("up").alias("message_id")).distinct()
    leaves = reduce(DataFrame.unionByName, done).join(parents, key, "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.col("score").desc(), "message_id")
    chosen = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= paths)
    # From the leaves up again: one step, then two, then four, until all messages above are there. What each
    # round finds is written once, so that no round repeats the work of those before it.
    found = [stage_table(chosen.select(*key, "rank", "depth"), "paths")]
    for reach in reaches[:-1]:
        steps = reach.where("up IS NOT NULL").select(*key, "up", F.col("depth").alias("steps"))
        above = reduce(DataFrame.unionByName, found).join(steps, key).select(
            "tree_id", F.col("up").alias("message_id"), "rank", (F.col("depth") - F.col("steps")).alias("depth")
        )
        found.append(stage_table(above, "paths"))
    return reduce(DataFrame.unionByName, found).select("tree_id", "rank", "depth", "message_id")


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Every chosen path as one conversation: ``tree_id``, ``rank``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``tree_id``, ``message_id``, ``role`` and ``text``. A
    conversation is one string, so its tree has to fit into a task's memory.
    """
    ship_package(messages.sparkSession)

    @F.pandas_udf(FORMATTED)
    def put_together(path: pd.Series, numbers: pd.Series, roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for wanted, have, role, text in zip(path, numbers, roles, texts):
            at = dict(zip(have, range(len(have))))
            rows.append(format_turns((role[at[number]], text[at[number]]) for number in wanted))
        return pd.DataFrame(
            {"formatted": [r[0] for r in rows], "loss_spans": [[{"start": a, "end": b} for a, b in r[1]] for r in rows]}
        )

    trees = messages.groupBy("tree_id").agg(F.collect_list(F.struct("message_id", "role", "text")).alias("_m"))
    orders = paths.groupBy("tree_id", "rank").agg(F.sort_array(F.collect_list(F.struct("depth", "message_id"))).alias("_p"))
    made = put_together(F.col("_p.message_id"), F.col("_m.message_id"), F.col("_m.role"), F.col("_m.text"))
    return orders.join(trees, "tree_id").withColumn("_made", made).select("tree_id", "rank", "_made.*")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Plain conversations, each a tree with a single path: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and is ordered
    by ``turn`` (NULL first, ties by role and text). Repeated rows are repeated
    turns; rows without a ``conv_id`` are left out.
    """
    turns = turns.where("conv_id IS NOT NULL")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    messages = turns.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    )
    # The n turns of a conversation are messages 1 to n, each in reply to the one before.
    lengths = turns.groupBy(F.col("conv_id").alias("tree_id")).agg(F.count(F.lit(1)).alias("n"))
    replies = lengths.select("tree_id", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("message_id")).select(
        "*", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score")
    )
    return format_paths(choose_paths(replies), messages).select(F.col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a trainer sees of formatted conversations, as digests: turns, trained text and length."""
    ship_package(formatted.sparkSession)

    @F.pandas_udf("n_turns long, turns string, trained string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, trained in zip(texts, spans):
            turns = read_turns(text)
            loss = "".join(unescape(text[span["start"] : span["end"]]) for span in trained)
            rows.append((len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), loss))
        return pd.DataFrame(rows, columns=["n_turns", "turns", "trained"])

    return formatted.withColumn("_read", read("formatted", "loss_spans")).select(
        "conv_id",
        "_read.n_turns",
        F.sha2("_read.turns", 256).alias("turns_sha256"),
        F.length("_read.trained").cast("long").alias("loss_chars"),
        F.sha2("_read.trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
