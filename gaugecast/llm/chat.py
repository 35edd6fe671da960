"""Formatting of reply trees as conversations for chat training.

Messages name the message that they answer, so a discussion is a tree and every path
from its root to a leaf is one conversation.  Iterative self-joins find the paths:
each round joins every message's pointer with itself, which doubles how far it reaches,
so a thread of a million replies takes twenty rounds.  Branches are ranked by score,
and each chosen path becomes one text in this template:

    <|turn|>ROLE<|text|>TEXT<|end|>

followed by a line break for each turn.  A ``<|`` inside a role or text gets a backslash
between its two characters, one more if it has some already, so what was written can be
read back exactly.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast import session

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations, where each turn answers the one before.

    Takes ``conv_id, turn, role, text``; rows of one turn are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    ).withColumns({"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)})


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to and read from the shared folder, which cuts their lineage."""
    folder = session.run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def branches(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: ``tree_id, leaf_id, message_id, height``, height 0 at the leaf.

    A message whose parent is missing is a root.  A message whose ancestors run in a
    circle has no root and is on no path.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id")
    parents = nodes.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null")
    leaf = nodes.join(parents, [nodes["tree_id"].eqNullSafe(parents["tree_id"]), nodes["message_id"] == parents["message_id"]], "left_anti")
    paths = leaf.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height"))
    known = nodes.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_up"))
    pointers = nodes.join(known, nodes["tree_id"].eqNullSafe(known["_tree"]) & (nodes["parent_id"] == known["_up"]))
    pointers = _stored(pointers.select("tree_id", "message_id", F.col("parent_id").alias("up")), "reply-pointers")
    largest = nodes.groupBy("tree_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    reach = 1
    while reach < 2 * largest and not pointers.isEmpty():
        far = pointers.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_at"), F.col("up").alias("_up"))
        step = paths.join(far, paths["tree_id"].eqNullSafe(far["_tree"]) & (paths["message_id"] == far["_at"]))
        step = step.select("tree_id", "leaf_id", F.col("_up").alias("message_id"), (F.col("height") + reach).alias("height"))
        paths = _stored(paths.unionByName(step), "reply-paths")
        further = pointers.join(far, pointers["tree_id"].eqNullSafe(far["_tree"]) & (pointers["up"] == far["_at"]))
        pointers = _stored(further.select("tree_id", "message_id", F.col("_up").alias("up")), "reply-pointers")
        reach *= 2
    endless = pointers.select(F.col("tree_id").alias("_tree"), F.col("message_id").alias("_at"))
    return paths.join(endless, paths["tree_id"].eqNullSafe(endless["_tree"]) & (paths["leaf_id"] == endless["_at"]), "left_anti")


def format_branches(messages: DataFrame, most: int | None = None) -> DataFrame:
    """One row per branch: ``tree_id, leaf_id, rank, score, formatted, loss_spans``.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``, with message
    ids unique in their tree.  A branch scores the mean of its messages; ``most`` keeps
    that many of the best for each tree, ties going to the smaller leaf id.
    ``loss_spans`` lists where assistant texts begin and end in ``formatted``, in
    characters.  Null roles and texts are empty, a null score is 0, messages without an id
    are left out, and an empty table gives no rows.
    """
    messages = messages.where("message_id is not null")
    own = messages.select(
        F.col("tree_id").alias("_tree"),
        F.col("message_id").alias("_message"),
        F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    paths = branches(messages)
    turns = paths.join(own, paths["tree_id"].eqNullSafe(own["_tree"]) & (paths["message_id"] == own["_message"]))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    turns = turns.withColumn("turn", F.concat(head, "text", F.lit(END + "\n"))).withColumn("head", F.length(head))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")
    turns = turns.withColumn("span", F.struct(start.alias("start"), (start + F.length("text")).alias("end")))
    learned = F.col("role") == LEARNED_ROLE
    found = turns.groupBy("tree_id", "leaf_id").agg(
        F.avg("score").alias("score"),
        F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("at"), "turn"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(learned, F.col("span")))).alias("loss_spans"),
    )
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    found = found.withColumn("rank", rank)
    chosen = found if most is None else found.where(F.col("rank") <= most)
    return chosen.select("tree_id", "leaf_id", "rank", "score", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    pieces = F.split(formatted, r"<\|turn\|>")  # nothing stands before the first turn
    pieces = F.slice(pieces, F.lit(2), F.size(pieces))
    return F.transform(
        pieces,
        lambda x: F.struct(
            unescape(F.split_part(x, F.lit(TEXT), F.lit(1))).alias("role"),
            unescape(F.split_part(F.split_part(x, F.lit(TEXT), F.lit(2)), F.lit(END), F.lit(1))).alias("text"),
        ),
    )


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and reads them back, to show that nothing is lost.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    formatted = format_branches(threads(conversations))
    turns = read_turns(F.col("formatted"))
    read = formatted.select("tree_id", "formatted", turns.alias("turns"), F.array_join(read_loss(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
