"""Formatting conversations from reply trees for training.

Messages form trees: each names the message it replies to.  Every path from a
root to a leaf is one possible conversation.  Self-joins that double their reach
in each round give every leaf its ancestors, so a tree of any depth takes about
log2(depth) rounds.  Branches are ranked by their mean message score and the
chosen ones are written with a template.

The template marks every turn with control strings.  Where a text or role holds
such a string itself, it is escaped, and reading unescapes it: the texts come
back exactly.  The loss mask lists, turn by turn, which code points of the output
an assistant wrote.

Null texts and roles count as empty.  Messages whose parent does not exist are
roots.  Messages that reply to each other in a circle, and all replies below them,
have no root and so belong to no path.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanwright.llm.tables import stored

TURN, END = "<|turn|>", "<|end|>"
# What a text must not be able to say, and how it is written instead; "&" comes first.
ESCAPES = [("&", "&amp;"), ("<|", "&lt;|"), ("<s>", "&lt;s>"), ("</s>", "&lt;/s>"),
           ("[INST]", "&#91;INST]"), ("[/INST]", "&#91;/INST]")]
UNESCAPES = [("&lt;", "<"), ("&#91;", "["), ("&#10;", "\n"), ("&amp;", "&")]


def escape(text: Column) -> Column:
    for plain, safe in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for safe, plain in UNESCAPES:
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def reply_chains(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations: each turn replies to the one before it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Equal turns are
    ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.withColumn("message", F.row_number().over(order).cast("long")).select(
        "conv_id", "message",
        F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.lit(1.0).alias("score"))


def best_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The messages of each conversation's ``keep`` best root-to-leaf paths.

    ``messages`` has ``conv_id``, ``message`` (unique in its conversation),
    ``parent`` and ``score``.  Returns ``conv_id``, ``branch`` (1 is best),
    ``leaf``, ``place`` (0 at the root) and ``message``.  A path scores the mean
    of its messages; ties go to the smaller leaf.
    """
    nodes = messages.select("conv_id", "message", "parent", "score")
    existing = nodes.select("conv_id", F.col("message").alias("parent"))
    replies = nodes.join(existing, ["conv_id", "parent"], "left_semi").select("conv_id", "message", "parent")
    # jumps: the ancestor 2^k steps up; reached: every leaf's ancestors fewer than 2^k steps up.
    jumps = stored(replies.select("conv_id", F.col("message").alias("at"), F.col("parent").alias("up")), "jumps")
    leaves = nodes.join(jumps.select("conv_id", F.col("up").alias("message")), ["conv_id", "message"], "left_anti")
    reached = stored(leaves.select("conv_id", F.col("message").alias("leaf"), F.lit(0).cast("long").alias("back"),
                                   F.col("message").alias("at")), "paths")
    longest = nodes.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    step = 1
    while step <= longest and not jumps.isEmpty():
        further = reached.join(jumps, ["conv_id", "at"]).select(
            "conv_id", "leaf", (F.col("back") + step).alias("back"), F.col("up").alias("at"))
        reached = stored(reached.union(further), "paths")
        above = jumps.select("conv_id", F.col("at").alias("up"), F.col("up").alias("top"))
        jumps = stored(jumps.join(above, ["conv_id", "up"]).select("conv_id", "at", F.col("top").alias("up")), "jumps")
        step *= 2
    # Only a circle has an ancestor more steps up than there are messages.
    reached = reached.join(jumps.select("conv_id", F.col("at").alias("leaf")), ["conv_id", "leaf"], "left_anti")
    scores = nodes.select("conv_id", F.col("message").alias("at"), "score")
    ranked = reached.join(scores, ["conv_id", "at"]).groupBy("conv_id", "leaf").agg(
        F.avg("score").alias("score"), F.max("back").alias("depth")).withColumn(
        "branch", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf")))
    chosen = ranked.filter(F.col("branch") <= keep).select("conv_id", "leaf", "branch", "depth")
    return reached.join(chosen, ["conv_id", "leaf"]).select(
        "conv_id", "branch", "leaf", (F.col("depth") - F.col("back")).alias("place"), F.col("at").alias("message"))


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """``conv_id``, ``branch``, ``formatted`` and ``loss``, one span per turn.

    A turn's span holds the assistant's text in ``formatted`` (code points from
    0, end exclusive) and is empty for other roles.
    """
    head = F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit("&#10;")), F.lit("\n"))
    turns = paths.join(messages.select("conv_id", "message", "role", "text"), ["conv_id", "message"]).select(
        "conv_id", "branch", "place", head.alias("head"), escape(F.col("text")).alias("body"),
        (F.col("role") == "assistant").alias("own"))
    order = Window.partitionBy("conv_id", "branch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("head") + F.length("body") + F.lit(len(END))).over(order).cast("long") - len(END)
    placed = turns.withColumn("end", end).withColumn(
        "start", F.when(F.col("own"), F.col("end") - F.length("body")).otherwise(F.col("end")))
    rows = F.array_sort(F.collect_list(F.struct(
        "place", "start", "end", F.concat("head", "body", F.lit(END)).alias("written"))))
    return placed.groupBy("conv_id", "branch").agg(rows.alias("rows")).select(
        "conv_id", "branch", F.array_join("rows.written", "").alias("formatted"),
        F.transform("rows", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns`` (role, text) and ``learned``, the texts under the loss mask."""
    # Control strings cannot stand inside texts, so the output splits at them.
    pieces = F.slice(F.split("formatted", F.lit(r"\Q" + END + r"\E"), -1), F.lit(1), F.size("loss"))
    body = formatted.withColumn("pieces", pieces)

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        return F.struct(
            unescape(F.substring(piece, F.lit(len(TURN) + 1), line - len(TURN) - 1)).alias("role"),
            unescape(F.substring(piece, line + 1, F.length(piece))).alias("text"))

    def masked(piece: Column, span: Column) -> Column:
        size = (span["end"] - span["start"]).cast("int")
        return F.when(size > 0, unescape(F.right(piece, size))).otherwise(F.lit(""))

    return body.withColumn("turns", F.transform("pieces", turn)).withColumn(
        "learned", F.zip_with("pieces", "loss", masked)).drop("pieces")


def conversation_report(turns: DataFrame) -> DataFrame:
    """Format every conversation and report it as read back from the output."""
    messages = stored(reply_chains(turns), "messages")
    formatted = stored(format_paths(best_paths(messages), messages), "conversations")
    said = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
