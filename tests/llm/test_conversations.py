"""The repair of conversations on rows made up for these tests."""

import re
from hashlib import sha256

from pyspark.sql import functions as F

from batchwise.llm import conversations

#: Invented turns: (conversation, number, role, text).
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
    (1, 4, "user", "And now"), (1, 5, "assistant", "Fine."),
    (2, None, None, None), (2, 3, "tool", "Done."), (2, 7, "user", " \n"),
    (None, 0, "user", "Who?"), (None, 1, "user", "Me?"),
]


def test_faults_are_found_and_repaired(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("own"))
    plans, turns = conversations.repair_conversations(rows)
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    found = {row.conv_id: tuple(row)[1:] for row in plans.select("conv_id", *columns).collect()}
    assert found[1] == (1, 0, 1, 1, 1, 6, "KKDDDK")
    assert found[2] == (3, 2, 0, 0, 2, 6, "DDD")
    assert found[None] == (0, 0, 0, 0, 1, 1, "KR")
    kept = sorted((tuple(row) for row in turns.collect()), key=repr)
    assert [t for t in kept if t[0] is None] == [(None, 0, "user", "Who?"), (None, 1, "assistant", "Me?")]
    assert not [t for t in kept if t[0] == 2]
    digests = {row.conv_id: row.repaired_sha256 for row in conversations.conversation_digests(turns).collect()}
    assert digests == {None: sha256(b"user:Who?\nassistant:Me?").hexdigest(), 1: sha256(
        b"system:Be kind.\nuser:Hi!\nassistant:Fine.").hexdigest()}


def test_a_long_conversation_and_none(spark):
    rows = spark.range(30_000).select(
        F.lit(7).cast("long").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"), F.concat("id", F.lit(".")).alias("text"))
    plans, turns = conversations.repair_conversations(rows)
    plan = plans.first()
    roles = "".join(row.role[0] for row in turns.orderBy("position").collect())
    assert re.fullmatch("(ua)+", roles) and len(roles) == sum(edit != "D" for edit in plan.audit)
    assert plan.cost == sum({"K": 0, "R": 1, "D": 2, "I": 5}[edit] for edit in plan.audit)
    plans, turns = conversations.repair_conversations(rows.limit(0))
    assert plans.count() == turns.count() == conversations.conversation_digests(turns).count() == 0
