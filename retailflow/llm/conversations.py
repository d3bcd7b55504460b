"""Render logged conversations for training, without snapshots of longer ones.

Chat services log a conversation anew after every turn, so most logged
conversations are the beginning of a longer one.  Every turn gets a hash of
its place, role and text; combined over the turns so far they identify each
beginning of each conversation.  A conversation whose whole hash is a proper
beginning elsewhere goes by an anti-join; of equal conversations the one with
the smallest id stays.  Only then are texts gathered and rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.rows import field


def _turns(log: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns under plain names, each once, with the hash that breaks ties in their order."""
    turns = log.select(
        field(log, conversation).alias("conversation"),
        field(log, turn).alias("turn"),
        F.coalesce(field(log, role), F.lit("unknown")).alias("role"),
        F.coalesce(field(log, text), F.lit("")).alias("text"),
    )
    return turns.filter("conversation is not null").withColumn("tie", F.xxhash64("text"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conversation, turns)`` for those that are not the beginning of another.

    ``turns`` has conversation, turn, role, text and tie.  Only hashes are
    sorted and joined; a conversation of any length streams through.
    """
    marks = turns.select("conversation", "turn", "role", "tie", F.xxhash64("text", "role", F.lit(1)).alias("mark")).distinct()
    so_far = Window.partitionBy("conversation").orderBy("turn", "role", "tie")
    placed = marks.withColumn("place", F.row_number().over(so_far))
    running = so_far.rowsBetween(Window.unboundedPreceding, 0)
    beginnings = placed.select(
        "conversation",
        "place",
        *[F.bit_xor(F.xxhash64("place", "tie", "mark", F.lit(seed))).over(running).alias(f"hash{seed}") for seed in (1, 2)],
        F.lead("place").over(so_far).isNull().alias("whole"),
    )
    same = ["place", "hash1", "hash2"]
    whole = beginnings.filter("whole").groupBy(*same).agg(F.min("conversation").alias("conversation"))
    proper = beginnings.filter("not whole").select(*same).distinct()
    return whole.join(proper, same, "left_anti").select("conversation", F.col("place").alias("turns"))


def render_conversations(
    log: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    before: str = "<|im_start|>{role}\n",
    after: str = "<|im_end|>\n",
) -> DataFrame:
    """``(id, n_turns, text)``: one training text per maximal conversation.

    Turns follow their number; turns that share one follow role, then a hash
    of the text.  Repeated rows count once, a null text is an empty turn, a
    null role is ``unknown``, and turns without a number come first.  Rows
    without a conversation are left out.
    """
    turns = _turns(log, conversation_column, turn_column, role_column, text_column)
    kept = maximal_conversations(turns)
    head, _, tail = before.partition("{role}")
    # A training text is one row, so here a conversation's turns do meet.
    gathered = (
        turns.join(kept, "conversation")
        .groupBy("conversation", "turns")
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "tie", "text"))).alias("said"))
    )
    written = F.transform("said", lambda t: F.concat(F.lit(head), t["role"], F.lit(tail), t["text"], F.lit(after)))
    return gathered.select(
        F.col("conversation").alias(conversation_column), F.col("turns").alias("n_turns"), F.array_join(written, "").alias("text")
    )
