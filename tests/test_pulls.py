import uuid

from batchwise.jobs.pulls import pull_new_rows
from batchwise.sources.external import ExternalFeed
from batchwise.sources.feed import Feed, table_path
from batchwise.tables.warehouse import checkpoint_root


def test_table_stream_and_restarted_stream_give_the_same_rows(spark, sf001):
    feed, path = Feed(spark, sf001).rows, table_path(sf001, "feed_rows")
    root = f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"
    since, end = "2024-03-01T00", "2024-07-01T00"
    spark.dataSource.register(ExternalFeed)
    table = spark.read.format("external_feed").options(path=path, since=since, until=end).load()
    assert table.exceptAll(feed).isEmpty() and table.count() == feed.count()
    part = pull_new_rows(spark, path, since, "2024-04-10T13", root)
    assert part.where("received_at >= '2024-04-10 13:00:00'").isEmpty()
    assert 0 < part.count() == feed.where("received_at < '2024-04-10 13:00:00'").count()
    for _ in range(2):  # the second run finds nothing new
        rows = pull_new_rows(spark, path, since, end, root)
        assert rows.exceptAll(feed).isEmpty() and rows.count() == feed.count()
