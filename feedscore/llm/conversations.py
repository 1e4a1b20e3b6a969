"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

Every turn becomes one letter that tells its role and fault, so a conversation becomes a short
word. The cheapest edits from some turn to the end depend only on the letters from there on and
on the role that came before. Words that end alike therefore share the nodes of one automaton:
read backwards in sorted order, each distinct ending is solved once for all conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedscore.session import fresh_dir, ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
#: What an edit costs. A turn that is cut off costs ``CUT_OFF`` more unless it is deleted.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
#: A turn that has to go. Other turns are the initial of their role, in upper case if cut off.
GONE = "x"

#: What may follow: the start, or the role kept last. A conversation may end at the start or
#: after the assistant. ``EXPECTED`` is the role that can be inserted or given to a turn.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


def _with_inserts(plain: list[tuple]) -> list[tuple]:
    """The best (cost, edit) in every state when turns may also be inserted first."""
    best = list(plain)
    for state in (USER, ASSISTANT):
        best[state] = min(plain[state], (INSERT + plain[EXPECTED[state]][0], "I"))
    for state in (START, SYSTEM):
        best[state] = min(plain[state], (INSERT + best[USER][0], "I"))
    return best


#: The node after the last turn. Edits of equal cost differ in their letter, which settles ties.
END = _with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def solved_turn(letter: str, after: list[tuple]) -> list[tuple]:
    """The best (cost, edit) in every state before a turn, from those of the node ``after`` it."""
    role, plain = _INITIALS.get(letter.lower()), []
    extra = CUT_OFF if letter.isupper() else 0
    for state in range(4):
        choices = [(DELETE + after[state][0], "D")]
        if letter != GONE:
            choices.append((REROLE + extra + after[EXPECTED[state]][0], "R"))
            if role == EXPECTED[state] or (state, role) == (START, SYSTEM):
                choices.append((extra + after[role][0], "K"))
        plain.append(min(choices))
    return _with_inserts(plain)


def best_edits(word: str, nodes: list[list[tuple]]) -> tuple[str, list, list]:
    """The edits of the turns ``word``, and the place and new role of every turn that is left.

    ``nodes[k]`` is solved for the last ``k`` turns. Inserted turns have no place, kept ones no new role.
    """
    state, at, edits, places, roles = START, 0, [], [], []
    while edit := nodes[len(word) - at][state][1]:
        edits.append(edit)
        if edit != "D":
            state = _INITIALS[word[at].lower()] if edit == "K" else EXPECTED[state]
            places.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else NAMES[state])
        at += edit != "I"
    return "".join(edits), places, roles


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solves words given backwards and sorted: what a word shares with the last one is kept."""
    last, nodes = "", [END]
    for batch in batches:
        rows = []
        for backwards in batch.column("backwards").to_pylist():
            del nodes[len(commonprefix((last, backwards))) + 1:]
            for letter in backwards[len(nodes) - 1:]:
                nodes.append(solved_turn(letter, nodes[-1]))
            rows.append((backwards[::-1], nodes[-1][START][0], *best_edits(backwards[::-1], nodes)))
            last = backwards
        yield pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
            (pa.string(), pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.string())))],
            ["word", "cost", "audit", "places", "roles"])


def _place(text: Column) -> list[Column]:
    """What orders turns of one number after their role: a short form of the text's own order."""
    return [F.substring(text, 1, 16).alias("head"), F.xxhash64(text).alias("h1"),
            F.xxhash64(F.lit(1), text).alias("h2")]


def conversation_faults(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns``: numbers of faults, and the turns as letters in ``word``.

    Only short columns are moved; texts stay where they are.
    """
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = turns.select("conv_id", "turn", "role", *_place(F.col("text")), (said == "").alias("blank"),
                        (~F.substring(said, -1, 1).isin(*SENTENCE_ENDS)).alias("open"))
    alike = Window.partitionBy("conv_id", "role", "h1", "h2").orderBy("turn")
    rows = rows.withColumn("again", F.row_number().over(alike) > 1)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "head", "h1", "h2", "again")
    initial = F.substring("role", 1, 1)
    gone = F.col("blank") | F.col("again")
    letter = F.when(initial.isin(*_INITIALS), initial).otherwise("o")
    rows = rows.select(
        "*", F.row_number().over(order).alias("at"),
        (F.concat(F.lag(initial).over(order), initial)).alias("pair"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(order)) & F.col("turn").isNotNull()).alias("new_turn"),
        F.when(gone, GONE).when(F.col("open"), F.upper(letter)).otherwise(letter).alias("letter"))
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        F.count_if("blank").alias("blank"),
        F.count_if(~F.col("blank") & F.col("again")).alias("duplicate"),
        F.count_if(~gone & F.col("open")).alias("truncated"),
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))),
                                 lambda x: x["letter"]), "").alias("word"))


def repair_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    A repaired conversation is empty, or an optional system turn and then pairs of a user and an
    assistant turn. Blank turns and later copies of a turn are deleted. ``audit`` lists the edits in
    order: Keep, Rerole, Delete, Insert; of equally cheap ones the first in the alphabet counts.
    ``messages`` holds the role and text of every turn that is left. ``gaps`` counts the missing turn
    numbers, ``blank``, ``duplicate`` and ``truncated`` the turns by their first fault, ``illegal``
    the neighbours whose roles may not follow each other.

    Turns are taken by number, null first; equal numbers by role and text. Null roles and texts
    count as empty, rows of null conv_id as one conversation, other columns are ignored. An
    empty table gives no rows. The turns of one conversation have to fit in one row.
    """
    ship_package(spark)
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversation_faults(turns).write.parquet(path := fresh_dir(spark, "conversations"))
    found = spark.read.parquet(path)
    words = found.select(F.reverse("word").alias("backwards")).distinct()
    solved = (words.repartitionByRange("backwards").sortWithinPartitions("backwards")
              .mapInArrow(_solve, "word string, cost long, audit string, places array<int>, roles array<string>"))
    repairs = found.join(solved, "word").drop("word")
    # Repairs travel as one more row of their conversation, so that texts are moved only once.
    said = turns.select("conv_id", F.struct("turn", "role", *_place(F.col("text")), "text").alias("said"))
    given = repairs.select("conv_id", F.struct(*[c for c in repairs.columns if c != "conv_id"]).alias("repair"))
    both = said.unionByName(given, allowMissingColumns=True).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("said")).alias("said"), F.first("repair", ignorenulls=True).alias("repair"))
    message = F.zip_with("repair.places", "repair.roles", lambda at, role: F.struct(
        F.coalesce(role, F.get("said", at)["role"]).alias("role"),
        F.when(at.isNull(), "").otherwise(F.get("said", at)["text"]).alias("text")))
    return both.select("conv_id", "repair.*", message.alias("messages")).drop("places", "roles")
