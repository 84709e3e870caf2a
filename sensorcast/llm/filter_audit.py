"""What each filter of a cleaning step removes, whatever order the filters run in.

Documents are counted by the set of filters they fail. Per part of the corpus those
counts form a decision diagram: a node asks whether one filter fails, and weighs the
documents below it. Swapping two neighbouring levels of the diagram gives the next
order of the filters, so all orders come from one diagram. The path on which every
filter passes shows what each step removes and keeps.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from sensorcast.llm.tables import fresh_name, stored
from sensorcast.session import ship_package

MIN_WORDS = 100
MIN_DISTINCT = 80  # per cent of the words
MAX_CAPITALS = 10  # per cent of the characters
SYMBOLS = "#$%&*|"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MAX_FILTERS = 8  # all orders are reported, and 9 filters have 362,880
LONG_TEXT = 1 << 20  # bytes; words of longer texts are not held all at once


def word_numbers(text: bytes) -> tuple[int, int]:
    """How many words a text has, and how many different ones."""
    if len(text) <= LONG_TEXT:
        words = text.split()
        return len(words), len(set(words))
    seen, n = set(), 0
    for word in re.finditer(rb"\S+", text):
        seen.add(word[0])
        n += 1
    return n, len(seen)


def text_failures(text: str) -> dict[str, bool]:
    """The checks that look at one text alone; true means it fails."""
    data = text.encode()
    words, distinct = word_numbers(data)
    return {
        "short": words < MIN_WORDS,
        "repetitive": 100 * distinct < MIN_DISTINCT * words,
        "shouting": 100 * (len(data) - len(data.translate(None, CAPITALS.encode()))) > MAX_CAPITALS * len(text),
        "symbols": len(data.translate(None, SYMBOLS.encode())) < len(data),
    }


TEXT_CHECKS = tuple(text_failures(""))


@F.arrow_udf(returnType=StructType([StructField(c, BooleanType()) for c in TEXT_CHECKS]))
def _text_failures(texts: pa.Array) -> pa.Array:
    rows = [text_failures(t.as_py() or "") for t in texts]
    return pa.StructArray.from_arrays([pa.array([r[c] for r in rows], pa.bool_()) for c in TEXT_CHECKS], list(TEXT_CHECKS))


def failed_checks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "failed") -> DataFrame:
    """All columns but the text, and ``into``: a struct of booleans, true where a check fails.

    The checks are ``short``, ``repetitive``, ``shouting``, ``symbols`` and ``copy``. A copy is a
    text that a smaller id has as well, anywhere in the table; rows that share an id are no
    copies of each other, and a row without an id neither is a copy nor makes one. Null texts
    are empty.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest, first = fresh_name(docs, "digest"), fresh_name(docs, "first")
    others = [c for c in docs.columns if c.lower() != text_col.lower()]
    checked = stored(docs.select(*others, _text_failures(text).alias(into), F.unhex(F.sha2(F.encode(text, "UTF-8"), 256)).alias(digest)))
    repeated = checked.groupBy(digest).agg(F.min(id_col).alias(first), F.max(id_col).alias("last")).where(F.col(first) < F.col("last"))
    joined = checked.join(repeated.select(digest, first), digest, "left")
    copy = F.coalesce(F.col(id_col) > F.col(first), F.lit(False))
    return joined.select(*others, F.col(into).withField("copy", copy).alias(into))


@dataclass(eq=False)
class Node:
    """Documents by whether they pass or fail a filter. A leaf has no filter."""

    weight: tuple[int, ...]
    filter: int = -1
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """Counts by failed filters. A node is left out where no document fails its filter."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        """``counts``: numbers of documents for each bit mask of failed filters."""
        self.order = list(range(filters))
        self.nothing = Node((0,) * len(next(iter(counts.values()))))
        self.root = self._build(counts, 0)

    def _build(self, counts: dict[int, tuple[int, ...]], at: int) -> Node:
        if not counts:
            return self.nothing
        if at == len(self.order):
            return Node(next(iter(counts.values())))
        failed = {m: w for m, w in counts.items() if m >> at & 1}
        passed = {m: w for m, w in counts.items() if m not in failed}
        return self._node(at, self._build(passed, at + 1), self._build(failed, at + 1), {})

    def _node(self, of: int, passed: Node, failed: Node, made: dict) -> Node:
        if failed is self.nothing:
            return passed
        if (passed, failed) not in made:
            made[passed, failed] = Node(tuple(map(sum, zip(passed.weight, failed.weight))), of, passed, failed)
        return made[passed, failed]

    def _nodes(self, of: int) -> list[Node]:
        found, queue = {}, [self.root]
        while queue:
            node = queue.pop()
            if node.passed and node not in found:
                found[node] = node.filter == of
                queue += node.passed, node.failed
        return [node for node, wanted in found.items() if wanted]

    def swap(self, at: int) -> None:
        """Exchange the filters at positions ``at`` and ``at + 1``.

        A node keeps its place and weight, so nothing above it changes.
        """
        upper, lower = self.order[at : at + 2]
        split = lambda node: (node.passed, node.failed) if node.filter == lower else (node, self.nothing)
        made: dict = {}
        for node in self._nodes(upper):
            if lower in (node.passed.filter, node.failed.filter):
                (pass_pass, pass_fail), (fail_pass, fail_fail) = split(node.passed), split(node.failed)
                node.filter = lower
                node.passed = self._node(upper, pass_pass, fail_pass, made)
                node.failed = self._node(upper, pass_fail, fail_fail, made)
        self.order[at : at + 2] = lower, upper

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Each filter in order, with what it removes and what is left after it."""
        node = self.root
        for of in self.order:
            removed = self.nothing.weight
            if node.filter == of:
                removed, node = node.failed.weight, node.passed
            yield of, removed, node.weight


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps, one after another, lead through all orders of ``n`` things."""
    if n < 2:
        return
    inner = neighbour_swaps(n - 1)
    while True:
        for sweep, shift in ((range(n - 2, -1, -1), 1), (range(n - 1), 0)):
            yield from sweep
            at = next(inner, None)
            if at is None:
                return
            yield at + shift


def all_orders(counts: dict[int, tuple[int, ...]], filters: int) -> Iterator[tuple[tuple[int, ...], list]]:
    """Every order of the filters with its steps."""
    diagram = Diagram(counts, filters)
    yield tuple(diagram.order), list(diagram.steps())
    for at in neighbour_swaps(filters):
        diagram.swap(at)
        yield tuple(diagram.order), list(diagram.steps())


def audit_filters(docs: DataFrame, failed: dict[str, Column], part: Column, losses: dict[str, Column] | None = None) -> DataFrame:
    """One row per part of the corpus, order of the filters and step.

    ``failed`` names the filters and says where they fail (null: not). ``losses`` names kinds of
    documents to count where they are removed. Columns: ``part`` (null: empty text),
    ``filter_order`` (the names joined), ``step`` from 1, ``filter``, ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail the filter but were removed before), ``unique_fails``
    (fail this filter only), ``shapley`` (removed by the filter, summed over all orders) and
    ``NAME_lost`` for each loss. An empty table has no parts and gives no rows.

    Spark counts documents by part and set of failed filters, so a group handed to the
    diagram has at most 2 to the power of the filters rows, however large the part.
    """
    names, kinds = list(failed), list(losses or {})
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"from 1 to {MAX_FILTERS} filters, not {len(names)}")
    ship_package(docs.sparkSession)
    one = lambda c: F.coalesce(c, F.lit(False)).cast("long")
    mask = sum((one(c) * (1 << k) for k, c in enumerate(failed.values())), F.lit(0))
    narrow = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"), *(one(losses[k]).alias(f"n{i}") for i, k in enumerate(kinds)))
    counted = narrow.groupBy("part", "mask").agg(F.count("*").alias("n"), *(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(kinds))))
    weights = ["n", *(f"n{i}" for i in range(len(kinds)))]
    numbers = ["kept", "removed", "redundant", "unique_fails", "shapley", *(f"{k}_lost" for k in kinds)]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {int(r[0]): tuple(map(int, r[1:])) for r in rows[["mask", *weights]].itertuples(index=False)}
        orders = list(all_orders(counts, len(names)))
        fails, alone, total = ({f: 0 for f in range(len(names))} for _ in range(3))
        for order, steps in orders:
            fails[order[0]] = steps[0][1][0]  # first in order: all that fail it
            alone[order[-1]] = steps[-1][1][0]  # last in order: those that fail nothing else
            for f, removed, _ in steps:
                total[f] += removed[0]
        out = [
            ("".join(names[f] for f in order), step, names[f], kept[0], removed[0], fails[f] - removed[0], alone[f], total[f], *removed[1:])
            for order, steps in orders
            for step, (f, removed, kept) in enumerate(steps, 1)
        ]
        frame = pd.DataFrame(out, columns=["filter_order", "step", "filter", *numbers])
        frame.insert(0, "part", rows["part"].iloc[0])
        return frame

    schema = "part string, filter_order string, step int, filter string, " + ", ".join(f"`{c}` bigint" for c in numbers)
    return counted.groupBy("part").applyInPandas(audit, schema)
