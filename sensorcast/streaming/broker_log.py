"""A table of broker records as a stream, read by topic, partition and offset.

Serves live jobs where there is no broker: from a recorded log, or a landed feed that is
processed again. As with a broker, the position in each topic partition is kept in the
query's checkpoint, and a micro-batch holds at most so many records.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sensorcast.session import ship_package
from sensorcast.sources.tables import SCHEMAS

TASK_RECORDS = 500_000  # offsets that one task reads
TASK_RANGES = 500  # topic partitions that one task reads
MAX_RUNS = 200  # runs of offsets told apart in a topic partition
NARROW_GAP = 10_000  # missing offsets that don't end a run
# A task holds a few pages of a row group, not whole row groups of several files.
FEW_AT_ONCE = {
    "batch_size": 20_000,
    "batch_readahead": 1,
    "fragment_readahead": 1,
    "use_threads": False,
    "fragment_scan_options": ds.ParquetFragmentScanOptions(use_buffered_stream=True, pre_buffer=False),
}
ARROW_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", "UTC")),
        ("key", pa.string()),
        ("value", pa.string()),
    ]
)


def advance(at: dict[str, int], ends: dict[str, int], limit: int) -> dict[str, int]:
    """The next positions: at most ``limit`` records on (0: no limit), shared in proportion to what waits."""
    waiting = [max(0, ends[k] - at[k]) for k in ends]
    total = sum(waiting)
    if not limit or total <= limit:
        return {k: max(at[k], ends[k]) for k in ends}
    shares = [limit * seen // total for seen in accumulate(waiting)]
    return {k: at[k] + share - before for k, share, before in zip(ends, shares, [0, *shares])}


def split_ranges(start: dict[str, int], end: dict[str, int]) -> list[list[tuple[str, int, int]]]:
    """The offsets between two positions, as (topic partition, from, until), in groups for one task each."""
    tasks: list[list[tuple[str, int, int]]] = [[]]
    room = TASK_RECORDS
    for name in sorted(end):
        at = start[name]
        while at < end[name]:
            if not room or len(tasks[-1]) == TASK_RANGES:
                tasks.append([])
                room = TASK_RECORDS
            until = min(end[name], at + room)
            tasks[-1].append((name, at, until))
            room -= until - at
            at = until
    return [task for task in tasks if task]


class Runs:
    """The offsets a topic partition holds, as (first, last) of runs without a wide gap.

    Places count the offsets within the runs, so that batches and tasks don't spend their share on gaps.
    """

    def __init__(self, runs: list[tuple[int, int]]):
        self.runs = runs
        self.before = [0, *accumulate(last - first + 1 for first, last in runs)]

    def place(self, offset: int) -> int:
        i = bisect_right(self.runs, offset, key=lambda run: run[0]) - 1
        return 0 if i < 0 else self.before[i] + min(offset - self.runs[i][0], self.before[i + 1] - self.before[i])

    def offset(self, place: int) -> int:
        i = max(0, bisect_left(self.before, place) - 1)
        return self.runs[i][0] + place - self.before[i]


class LogReader(DataSourceStreamReader):
    """``at`` follows the batches. After a restart Spark gives the position by asking for an empty range there."""

    def __init__(self, options: dict[str, str]):
        self.path = re.sub("^file:/+", "/", options["path"])
        self.limit = int(options["limit"])
        self.held = {name: Runs(runs) for name, runs in json.loads(options["runs"]).items()}
        self.at: dict[str, int] = {}

    def places(self, offsets: dict[str, int]) -> dict[str, int]:
        return {name: runs.place(offsets[name]) if name in offsets else 0 for name, runs in self.held.items()}

    def initialOffset(self) -> dict:
        return {name: runs.offset(0) for name, runs in self.held.items()}

    def latestOffset(self) -> dict:
        at = self.places(self.at)
        following = advance(at, {name: runs.before[-1] for name, runs in self.held.items()}, self.limit)
        moved = {name: self.held[name].offset(place) for name, place in following.items() if place > at[name]}
        return {**self.initialOffset(), **self.at, **moved}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.at = end
        tasks = split_ranges(self.places(start), self.places(end))
        return [InputPartition([(name, self.held[name].offset(a), self.held[name].offset(b)) for name, a, b in task]) for task in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        names, starts, ends = (pa.array(column) for column in zip(*partition.value))
        numbers, topics = zip(*(name.split(":", 1) for name, _, _ in partition.value))
        numbers = [int(number) for number in numbers]
        between = lambda name, first, last: (ds.field(name) >= first) & (ds.field(name) <= last)
        # Ranges skip row groups, however many topic partitions there are; each record is then looked up.
        near = between("topic", min(topics), max(topics)) & between("partition", min(numbers), max(numbers))
        near = near & between("offset", min(starts.to_pylist()), max(ends.to_pylist()) - 1)
        for batch in ds.dataset(self.path, format="parquet").to_batches(columns=ARROW_SCHEMA.names, filter=near, **FEW_AT_ONCE):
            place = pc.binary_join_element_wise(batch["partition"].cast(pa.string()), batch["topic"].cast(pa.string()), ":")
            found = pc.index_in(place, value_set=names)
            rows = batch.filter(pc.and_(pc.greater_equal(batch["offset"], starts.take(found)), pc.less(batch["offset"], ends.take(found))))
            if rows.num_rows:
                yield pa.RecordBatch.from_arrays([rows[f.name].cast(f.type) for f in ARROW_SCHEMA], schema=ARROW_SCHEMA)


class BrokerLog(DataSource):
    @classmethod
    def name(cls) -> str:
        return "broker_log"

    def schema(self) -> StructType:
        return SCHEMAS["sensor_feed"]

    def streamReader(self, schema: StructType) -> LogReader:
        return LogReader(self.options)


def log_stream(spark: SparkSession, path: str, topics: list[str] | None = None, max_records_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table of broker records at ``path`` as a stream, each topic partition from its earliest offset.

    ``topics`` subscribes to some topics only. Records that arrive in the table after the
    start are read by the next run with the same checkpoint. Row groups that hold a range of
    offsets of few topics make small batches cheap; elsewhere each batch scans the table.
    Records without a topic, partition or offset have no position and are not read.
    """
    ship_package(spark)
    spark.dataSource.register(BrokerLog)
    records = spark.read.schema(SCHEMAS["sensor_feed"]).parquet(path)
    if topics is not None:
        records = records.filter(F.col("topic").isin(list(topics)))
    held = records.dropna(subset=["topic", "partition", "offset"])
    bounds = held.groupBy("topic", "partition").agg(F.min("offset").alias("_from"), F.max("offset").alias("_to"))
    width = F.greatest(F.lit(NARROW_GAP), F.ceil((F.col("_to") - F.col("_from") + 1) / F.lit(MAX_RUNS)))
    parts = held.join(F.broadcast(bounds), ["topic", "partition"]).groupBy("topic", "partition", F.floor((F.col("offset") - F.col("_from")) / width).alias("part"))
    runs: dict[str, list[list[int]]] = {}
    for r in parts.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).orderBy("topic", "partition", "part").collect():
        found = runs.setdefault(f"{r.partition}:{r.topic}", [])
        if found and r.first - found[-1][1] <= NARROW_GAP:
            found[-1][1] = r.last
        else:
            found.append([r.first, r.last])
    reader = spark.readStream.format(BrokerLog.name()).option("path", path).option("limit", str(max_records_per_trigger or 0))
    return reader.option("runs", json.dumps(runs)).load()
