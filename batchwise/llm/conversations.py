"""Find faulty turns of conversations and repair them with the fewest edits.

A turn is blank, repeats an earlier one, or ends without a full stop, question or exclamation mark. What is
left must be an optional system turn, then user and assistant in turns. The plans come from `turn_plans`.
No step brings the turns of one conversation together, but for one letter a turn; only a digest of a
whole repaired conversation has to read its text in order.

A null role or text counts as one space, and a role other than the three known ones as unknown. Turns
stand by number, nulls first, then by role and text. A null id is a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwise.llm.places import with_places
from batchwise.llm.texts import map_texts, saved
from batchwise.llm.turn_plans import LETTERS, kept_turns, plan_repairs

BLANKS = " \t\n\x0b\f\r"
#: Turns whose letters are brought together at first.
CHUNK = 4096
PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _letters() -> Column:
    """The letter of a turn, from its last sign and whether it is the first of its kind."""
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("last") == "", 1).when(~F.col("first"), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    return F.substring(F.lit(LETTERS), role * 4 + fault + 1, F.lit(1))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans, one for each conversation (see `plan_conversations`), and the repaired turns (see `repaired_turns`).

    `rows` has conv_id, turn, role and text; other columns are left out. No rows give no plans.
    """
    turns, letters = marked_turns(rows)
    plans = saved(plan_conversations(letters))
    return plans.drop("places", "roles"), repaired_turns(turns, plans)


def marked_turns(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns with their `place` in the conversation, and for each turn the letter of its role and fault."""
    filled = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = rows.select("conv_id", "turn", *filled)
    turns = turns.withColumn("same", F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"), 256)))
    turns = turns.withColumn("begins", F.left("text", F.lit(100)))
    turns = saved(with_places(turns, "conv_id", ["turn", "role", "begins", "same"]).drop("begins", "total"))
    firsts = turns.groupBy("conv_id", "same").agg(F.min("place").alias("place"))
    firsts = firsts.select(F.col("conv_id").alias("_conv_id"), F.col("place").alias("_place"))
    here = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("place") == F.col("_place"))
    short = turns.select("conv_id", "turn", "role", "place", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("last"))
    marked = short.join(firsts, here, "left").withColumn("first", F.col("_place").isNotNull())
    return turns.drop("same"), marked.select("conv_id", "turn", "place", _letters().alias("letter"))


def _joined(order: str, text: str) -> Column:
    parts = F.sort_array(F.collect_list(F.struct(order, text)))
    return F.array_join(F.transform(parts, lambda part: part[text]), "")


def plan_conversations(letters: DataFrame) -> DataFrame:
    """One row for each conversation: missing turn numbers (`gaps`), faults, cost and edits, and what each turn becomes."""
    chunk = F.floor(F.col("place") / CHUNK).alias("chunk")
    chunks = letters.groupBy("conv_id", chunk).agg(_joined("place", "letter").alias("letters"))
    whole = chunks.groupBy("conv_id").agg(_joined("chunk", "letters").alias("letters"))
    numbers = letters.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("_conv_id"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    whole = whole.join(numbers.agg(gaps.alias("gaps")), F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")

    def make():
        def plans(conversations: list[str]) -> list:
            found = plan_repairs(conversations)
            turns = [kept_turns(letters, plan.audit) for letters, plan in zip(conversations, found, strict=True)]
            return [*zip(*found, strict=True), *zip(*turns, strict=True)] if found else [[]] * 8

        return plans

    return map_texts(whole, "letters", f"{PLAN}, places array<long>, roles array<string>", make, drop=("letters",))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position from 0, role and text (empty if inserted)."""
    new = plans.select("conv_id", F.posexplode(F.arrays_zip("places", "roles")).alias("position", "new"))
    new = new.select(F.col("conv_id").alias("_conv_id"), "position", F.col("new.places").alias("_place"), F.col("new.roles").alias("_role"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("place") == F.col("_place"))
    found = new.join(turns, same, "left")
    role, text = F.coalesce("_role", "role"), F.coalesce("text", F.lit(""))
    return found.select(F.col("_conv_id").alias("conv_id"), "position", role.alias("role"), text.alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns in order, as role:text joined by newlines.

    The digest reads a conversation from start to end, so its turns pass one task; none of them are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": found})

        ids, found, digest = [], [], None
        for batch in batches:
            for conv_id, position, line in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "line"))):
                if position == 0:
                    if digest:
                        found.append(digest.hexdigest())
                    ids.append(conv_id)
                    digest = hashlib.sha256()
                digest.update(("\n" if position else "").encode() + line.encode())
            if len(found) >= 10_000:
                last = ids.pop()
                yield row()
                ids, found = [last], []
        if digest:
            found.append(digest.hexdigest())
            yield row()

    lines = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "position", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(run, "conv_id long, repaired_sha256 string")
