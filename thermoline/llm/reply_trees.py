"""Chat conversations from reply trees.

Messages that answer one another form trees. Self-joins follow the way from each message to
its root: every round doubles the stretch that is known, with the sum of its scores, so a
thread of a thousand replies takes ten joins, and a message stays one row. Branches are
ranked by their messages' mean score. Only the chosen ones are then written out message by
message, over the same stretches, and formatted as one conversation each, with the spans
of text that a model is trained on.

Every turn is written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Control strings begin with ``<|``; inside a text a backslash is put between the two
characters, and one more where backslashes stand there already. ``turns`` and
``learned_text`` read both back exactly. Role names are URL-encoded, which changes no
usual role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoline.llm.setup import prepare

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TURN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def escaped(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column | str) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def threads(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as reply trees in which each turn answers the one before.

    Turns that share a number, or have none, follow one another by role and text; turns
    without a number come last.
    """
    order = [F.asc_nulls_last("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("text")]
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("long")
    return turns.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text").select(
        "*", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score")
    )


def ways_to_root(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Each message's way to its root, and the hops that lead there.

    ``messages`` has tree_id, message_id, parent_id and score. The first result has tree_id,
    message_id, ``total`` (scores from the message up to its root) and ``n_turns``; messages that
    lead into a ring are left out. The n-th hops, from 0, have tree_id, message_id and ``up``, the
    message 2**n further up.
    """
    prepare(messages.sparkSession)
    known = messages.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    # A message that answers an unknown one starts a tree of its own.
    ways = messages.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", "up", F.col("score").alias("total"), F.lit(1).cast("long").alias("n_turns")
    ).checkpoint()
    longest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    hops: list[DataFrame] = []
    while 2 ** len(hops) < longest:
        under_way = ways.filter("up IS NOT NULL")
        if under_way.isEmpty():
            break
        hops.append(under_way.select("tree_id", "message_id", "up"))
        further = ways.select(
            "tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("n_turns").alias("turns")
        )
        longer = under_way.join(further, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("n_turns") + F.col("turns")).alias("n_turns"),
        )
        ways = ways.filter("up IS NULL").unionByName(longer).checkpoint()
    return ways.filter("up IS NULL").drop("up"), hops


def paths(leaves: DataFrame, hops: list[DataFrame]) -> DataFrame:
    """(tree_id, leaf_id, message_id, above) for each message on the way from a leaf (``above`` 0) to its root."""
    found = leaves.select("tree_id", "leaf_id", F.col("leaf_id").alias("message_id"), F.lit(0).cast("long").alias("above"))
    for n, hop in enumerate(hops):
        further = found.join(hop, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("message_id"), (F.col("above") + 2**n).alias("above")
        )
        found = found.unionByName(further.checkpoint())
    return found


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each tree as formatted conversations.

    ``messages`` has tree_id, message_id (unique within the tree), parent_id, role, text and
    score. Returns ``tree_id``, ``branch`` (rank from 1), ``leaf_id``, ``score``, ``n_turns``,
    ``conversation`` and ``learned``, the spans (start, end; characters from 0) of the
    assistant's texts. A path's score is the mean over its messages, null scores counting
    as 0; ties go to the longer path, then to the smaller leaf. Null texts and roles are
    empty. Messages without an id or a tree are left out, and so are rings of messages
    that answer one another. Other columns are ignored. No rows give no rows.
    """
    rows = messages.filter("tree_id IS NOT NULL AND message_id IS NOT NULL").select(
        "tree_id", "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    ways, hops = ways_to_root(rows.select("tree_id", "message_id", "parent_id", "score"))
    answered = rows.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = ways.join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), (F.col("total") / F.col("n_turns")).alias("score"), "n_turns"
    )
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("n_turns"), "leaf_id")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).filter(F.col("branch") <= branches).checkpoint()
    on_path = paths(chosen, hops)

    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    turn = F.struct(
        (-F.col("above")).alias("place"), F.length(head).alias("head"), F.length(escaped("text")).alias("size"),
        (F.col("role") == LEARNED_ROLE).alias("learn"), F.concat(head, escaped("text"), F.lit(END + "\n")).alias("turn"),
    )
    whole = (
        on_path.join(rows.drop("score", "parent_id"), ["tree_id", "message_id"])
        .select("tree_id", "leaf_id", turn.alias("t"))
        .select("tree_id", "leaf_id", "t.*")
    )
    before = Window.partitionBy("tree_id", "leaf_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")
    span = F.when(F.col("learn"), F.struct(start.alias("start"), (start + F.col("size")).alias("end")))
    joined = whole.select("tree_id", "leaf_id", "place", "turn", span.alias("span")).groupBy("tree_id", "leaf_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "turn"))).alias("turns"), F.array_sort(F.collect_list("span")).alias("learned")
    )
    return chosen.join(joined, ["tree_id", "leaf_id"]).select(
        "tree_id", "branch", "leaf_id", "score", "n_turns",
        F.array_join("turns.turn", "").alias("conversation"), "learned",
    )


def turns(conversation: Column | str) -> Column:
    """The turns (role, text) of a formatted conversation."""
    roles, texts = (F.regexp_extract_all(conversation, F.lit(TURN), F.lit(n)) for n in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(F.url_decode(r).alias("role"), unescaped(t).alias("text")))


def learned_text(conversation: Column | str, learned: Column | str) -> Column:
    """The text under the spans, in order, as it was before formatting."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (conversation, learned))
    cut = F.transform(
        spans, lambda s: unescaped(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    )
    return F.array_join(cut, "")
