"""Conversations as training texts, from trees of replies.

Self-joins that double their reach walk from every last message to its root.  The
branches of a conversation are ranked by the sum of their messages' scores, and
each chosen path becomes one text.

The template marks turns with control strings.  The same strings inside a message
are escaped by one backslash after ``<``, so that they can neither end a turn nor
get lost.  All steps are Spark SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role ends at the first line end, so its own are written as %0A."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def thread_replies(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``): each turn answers the one before.

    Turns with equal numbers follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("place"))

    def name(place: Column) -> Column:
        return F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), F.lit("/"), place)

    parent = F.when(F.col("place") > 1, name(F.col("place") - 1))
    return placed.select("conv_id", name(F.col("place")).alias("id"), parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: rows of ``leaf``, ``id`` and ``up``, the steps from the leaf.

    A message whose parent is missing is a root.  Replies that run in a circle
    are an error.
    """
    parents = messages.select(F.col("parent").alias("id")).where("id IS NOT NULL").distinct()
    leaves = messages.select("id").distinct().join(parents, "id", "left_anti")
    paths = stored(leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("up")), "chat")
    links = messages.join(parents.withColumnRenamed("id", "parent"), "parent").select("id", "parent")
    links = stored(links.join(messages.select(F.col("id").alias("parent")), "parent", "left_semi").select("id", "parent").distinct(), "chat")
    reach, most = 1, links.count()
    while not links.isEmpty():
        if reach > 2 * most:
            raise ValueError("replies run in a circle")
        further = paths.join(links, "id").select("leaf", F.col("parent").alias("id"), (F.col("up") + reach).alias("up"))
        paths = stored(paths.union(further), "chat")
        above = links.select(F.col("id").alias("parent"), F.col("parent").alias("next"))
        links = stored(links.join(above, "parent").select("id", F.col("next").alias("parent")), "chat")
        reach *= 2
    return paths


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One text for each of the best ``branches`` paths of every conversation.

    ``messages`` has ``conv_id``, ``id`` (unique), ``parent``, ``role``, ``text``
    and ``score``.  Returns ``conv_id``, ``leaf``, ``formatted`` and ``loss``: the
    start and length, in code points, of what the trained role says.  A null role
    or text counts as empty, a null score as 0.  Of equal scores, the longer path
    goes first, then the smaller leaf.
    """
    messages = stored(messages.select("conv_id", "id", "parent", "role", "text", "score"), "chat")
    score = F.coalesce("score", F.lit(0.0)).alias("score")
    paths = reply_paths(messages)
    scored = paths.join(messages.select("id", "conv_id", score), "id")
    ranked = scored.groupBy("conv_id", "leaf").agg(F.sum("score").alias("score"), F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), F.desc("n"), "leaf"))
    chosen = ranked.withColumn("place", place).where(F.col("place") <= branches).select("leaf")
    own = messages.select("id", "conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.join(chosen, "leaf").join(own, "id")
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    turn = F.struct((-F.col("up")).alias("place"), head.alias("head"), escape(F.col("text")).alias("text"), (F.col("role") == TRAINED_ROLE).alias("trained"))
    grouped = turns.groupBy("conv_id", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")

    def add(done: Column, turn: Column) -> Column:
        start = done["end"] + F.char_length(turn["head"])
        span = F.struct(start.alias("start"), F.char_length(turn["text"]).alias("length"))
        spans = F.when(turn["trained"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct((start + span["length"] + len(END)).alias("end"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return grouped.select("conv_id", "leaf", formatted.alias("formatted"), F.aggregate("turns", first, add, lambda done: done["spans"]).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: ``role`` and ``text``, unescaped."""
    turns = F.split(formatted, r"<\|im_end\|>\n", -1)

    def read(turn: Column) -> Column:
        line = F.instr(turn, F.lit("\n"))
        role = F.substring(turn, F.lit(len(START) + 1), line - len(START) - 1)
        return F.struct(_unescape_role(role).alias("role"), unescape(F.substring(turn, line + 1, F.char_length(turn))).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted texts of plain conversations hold when they are read back."""
    texts = format_conversations(thread_replies(turns))
    said = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = texts.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(said, "").alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
