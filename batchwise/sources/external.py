"""The upstream feed as a Spark data source, to be read as a table or as a stream.

The feed can be asked for the rows received in a span of time. Every question is for one UTC hour. As a
stream, the position in the feed is the end of the last hour pulled, which the query's checkpoint keeps.

    spark.dataSource.register(ExternalFeed)
    spark.readStream.format("external_feed").option("path", folder).option("since", "2024-03-01T00").load()

Options: ``path``, where the feed lies; ``since`` and ``until``, the first hour and the hour to stop before
(ISO format, UTC). Without ``until``, all hours that have ended are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from batchwise.sources.feed import FEED_ROWS

HOUR = timedelta(hours=1)
#: Hours that one task pulls, one after the other.
HOURS_PER_TASK = 24


def fetch(path: str, start: datetime, end: datetime) -> Iterator[pa.RecordBatch]:
    """Ask the feed for its rows received from ``start`` up to, not including, ``end``."""
    feed = ds.dataset(path, format="parquet")
    zone = feed.schema.field("received_at").type.tz
    first, last = (pa.scalar(int(t.timestamp()) * 1_000_000, pa.int64()).cast(pa.timestamp("us", zone)) for t in (start, end))
    asked = (ds.field("received_at") >= first) & (ds.field("received_at") < last)
    schema = to_arrow_schema(FEED_ROWS)
    for batch in feed.to_batches(columns=FEED_ROWS.fieldNames(), filter=asked):
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns, schema)], schema=schema)


def _hour(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(minute=0, second=0, microsecond=0, tzinfo=UTC)


class Hours(InputPartition):
    """Consecutive hours for one task."""

    def __init__(self, start: datetime, end: datetime):
        self.start, self.end = start, end


class HourlyReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.since = options["path"], _hour(options["since"])
        self.until = _hour(options["until"]) if "until" in options else None

    def last(self) -> datetime:
        return self.until or _hour(datetime.now(UTC).replace(tzinfo=None).isoformat())

    def hours(self, start: datetime, end: datetime) -> list[Hours]:
        step = HOURS_PER_TASK * HOUR
        return [Hours(start + i * step, min(end, start + (i + 1) * step)) for i in range(-((start - end) // step))]

    def partitions(self) -> list[Hours]:
        return self.hours(self.since, self.last())

    def read(self, partition: Hours) -> Iterator[pa.RecordBatch]:
        start = partition.start
        while start < partition.end:
            yield from fetch(self.path, start, start + HOUR)
            start += HOUR


class HourlyStream(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.reader = HourlyReader(options)

    def initialOffset(self) -> dict:
        return {"hour": self.reader.since.replace(tzinfo=None).isoformat()}

    def latestOffset(self, *limits) -> dict:
        return {"hour": self.reader.last().replace(tzinfo=None).isoformat()}

    def partitions(self, start: dict, end: dict) -> list[Hours]:
        return self.reader.hours(_hour(start["hour"]), _hour(end["hour"]))

    def read(self, partition: Hours) -> Iterator[pa.RecordBatch]:
        return self.reader.read(partition)


class ExternalFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return "external_feed"

    def schema(self):
        return FEED_ROWS

    def reader(self, schema) -> HourlyReader:
        return HourlyReader(self.options)

    def streamReader(self, schema) -> HourlyStream:
        return HourlyStream(self.options)
