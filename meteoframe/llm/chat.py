"""Chat training texts from trees of replies.

A tree holds the messages of one conversation, each answering another. Every way
from its first message to one that nobody answered is a branch; the best branches
of each tree become one text each. Self-joins that double the distance they look
back find the branches, so their number grows with the logarithm of the depth,
and they move ids and scores only. The messages themselves are shuffled once, by
tree.

In the text a turn stands between ``<turn ROLE>`` and ``</turn>``. Marks inside a
message get a backslash after the ``<``, and one more if they have some already,
so the messages can be read back unchanged. The loss spans cover what the model
should learn to write.
"""

from __future__ import annotations

import re
from urllib.parse import unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.llm.texts import map_batches
from meteoframe.session import stored

END = "</turn>\n"
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*/?turn)")

_PLACE = "array<struct<branch:int,back:bigint>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def conversations(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/conversations.parquet")


def messages_by_turn(turns: DataFrame) -> DataFrame:
    """Conversations stored as rows (conv_id, turn, role, text) as the messages
    of ``branches`` and ``formatted``.

    A message's id is its conversation, turn and a hash of role and text, so that
    rows which share a turn follow each other in a fixed order.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role, text).select(
        F.col("conv_id").alias("tree"), F.struct("conv_id", "turn", F.xxhash64("role", "text").alias("key")).alias("message"), "role", "text")


def replies_in_order(messages: DataFrame) -> DataFrame:
    """Links (tree, message, parent, score) of conversations without side
    branches, where each message answers the one before it."""
    before = F.lag("message").over(Window.partitionBy("tree").orderBy("message"))
    return messages.select("tree", "message").distinct().select("*", before.alias("parent"), F.lit(0.0).alias("score"))


def branches(links: DataFrame, best: int = 1) -> DataFrame:
    """Rows (tree, branch, back, message): the messages on the ``best`` branches
    of each tree, by the sum of their scores, with their distance from the
    branch's last one. Ties go to the branch whose last message has the smaller id.

    ``links`` has tree, message, parent and score. Message ids are unique across
    trees. A message whose parent is null or absent starts its tree. Messages
    that answer themselves, directly or not, start nowhere and are on no branch;
    so are the answers to them.
    """
    links = stored(links.groupBy("message").agg(F.first("tree").alias("tree"), F.min("parent").alias("parent"),
                                               F.sum(F.coalesce("score", F.lit(0.0))).alias("score")))
    known = links.select(F.col("message").alias("parent"), F.lit(True).alias("known"))
    # The ancestor 1, 2, 4 ... steps up, with the score of the steps between, of
    # the messages that have one. The others have reached the first message.
    jump = stored(links.join(known, "parent", "left").select("message", F.when(F.col("known"), F.col("parent")).alias("up"), "score"))
    jumps, total, most = [], jump.where("up is null"), links.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 1 << len(jumps) < 2 * most and not (moving := jump.where("up is not null")).isEmpty():
        jumps.append(moving)
        above = total.unionByName(moving).select(F.col("message").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        jump = stored(moving.join(above, "up").select("message", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score")))
        total = total.unionByName(jump.where("up is null"))
    last = links.join(links.select(F.col("parent").alias("message")), "message", "left_anti").select("tree", "message")
    order = Window.partitionBy("tree").orderBy(F.desc("score"), "message")
    chosen = last.join(total, "message").withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= best)
    places = chosen.select("tree", "branch", F.lit(0).cast("bigint").alias("back"), "message")
    for k, jump in reversed(list(enumerate(jumps))):
        here = F.struct("back", "message")
        there = F.when(F.col("up").isNotNull(), F.struct((F.col("back") + (1 << k)).alias("back"), F.col("up").alias("message")))
        both = places.join(jump.select("message", "up"), "message", "left").select("tree", "branch", F.explode(F.array_compact(F.array(here, there))).alias("at"))
        places = both.select("tree", "branch", "at.back", "at.message")
    return places


def formatted(messages: DataFrame, branches: DataFrame, learned: str = "assistant") -> DataFrame:
    """Rows (tree, branch, text, loss_starts, loss_ends): one text for each
    branch. The spans, in code points, cover the messages of the role ``learned``.

    ``messages`` has tree, message, role and text, none of the last two null. A
    message stored several times appears as often. A text is one row, so a branch
    must fit in memory.
    """
    places = branches.groupBy("tree", "message").agg(F.collect_list(F.struct("branch", "back")).cast(_PLACE).alias("places"))
    said = F.struct("role", "text")
    both = messages.select("tree", "message", said.alias("said"), F.lit(None).cast(_PLACE).alias("places")).union(
        places.select("tree", "message", F.lit(None).cast("struct<role:string,text:string>"), "places"))
    # All further steps group by the tree and more, so this is the only exchange of texts.
    met = both.repartition("tree").groupBy("tree", "message").agg(F.collect_list("said").alias("said"), F.flatten(F.collect_list("places")).alias("places"))
    turns = met.select("tree", F.explode("places").alias("place"), "said").select("tree", "place.*", F.explode("said").alias("said"))
    head = F.concat(F.lit("<turn "), F.url_encode("said.role"), F.lit(">\n"))
    parts = turns.select("tree", "branch", "back", (F.col("said.role") == learned).alias("learn"), head.alias("head"), escaped(F.col("said.text")).alias("body"))
    size = F.char_length("head") + F.char_length("body") + len(END)
    so_far = Window.partitionBy("tree", "branch").orderBy(F.desc("back")).rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.withColumn("stop", F.sum(size).over(so_far) - len(END))
    part = F.struct("stop", (F.col("stop") - F.char_length("body")).alias("start"), "learn", F.concat("head", "body", F.lit(END)).alias("piece"))
    whole = placed.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    learn = F.filter("parts", lambda p: p.learn)
    return whole.select("tree", "branch", F.array_join("parts.piece", "").alias("text"), learn.start.alias("loss_starts"), learn.stop.alias("loss_ends"))


def read_back(texts: DataFrame) -> DataFrame:
    """Rows (tree, branch, roles, messages, learned, chars): the turns found in
    the texts of ``formatted``, the messages under its loss spans, and the texts'
    lengths in code points."""
    def make():
        def work(trees, branch, texts, starts, ends):
            turns = [_TURN.findall(text) for text in texts]
            return (trees, branch, [[unquote_plus(role) for role, _ in t] for t in turns], [[unescaped(body) for _, body in t] for t in turns],
                    [[unescaped(text[a:b]) for a, b in zip(*spans)] for text, *spans in zip(texts, starts, ends)], [len(text) for text in texts])
        return work
    kind = texts.schema["tree"].dataType.simpleString()
    return map_batches(texts.select("tree", "branch", "text", "loss_starts", "loss_ends"), make,
                       f"tree {kind}, branch int, roles array<string>, messages array<string>, learned array<string>, chars bigint")
