import uuid

from batchwise.jobs.layout import cluster_facts, find_facts
from batchwise.jobs.loads import replay_batches
from batchwise.tables.warehouse import checkpoint_root


def test_lookups_by_id_and_by_time_open_few_files(spark, sf01):
    root = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    facts = replay_batches(spark, sf01, root=root).select("table_name", "id", "name", "value", "date", "created_at").checkpoint()
    report = {row["table_name"]: row for row in cluster_facts(spark, sf01, root=root).collect()}
    assert sum(row["rows"] for row in report.values()) == facts.count()
    for row in report.values():
        assert row["rows"] < 1000 or (row["files"] == 16 and row["id_files"] <= 8 and row["time_files"] <= 8)
    table = max(report, key=lambda name: report[name]["rows"])
    one = facts.where((facts.table_name == table) & facts.id.isNotNull() & facts.created_at.isNotNull()).first()
    for wanted in ({"record": one["id"]}, {"created_at": one["created_at"]}):
        found = find_facts(spark, root, table, **wanted)
        column, value = ("id", one["id"]) if "record" in wanted else ("created_at", one["created_at"])
        same = facts.where((facts.table_name == table) & (facts[column] == value))
        assert found.count() == same.count() > 0
        assert found.select(*same.columns).exceptAll(same).isEmpty()
        read = found.select("_metadata.file_path").distinct().count()
        assert read <= 8
