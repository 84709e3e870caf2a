"""Benchmark decontamination: find test strings in training documents with Wu-Manber search.

Every run of ``window`` consecutive words of a benchmark item is a test string (a
shorter item is one string). Strings of similar length share a pattern table:

* a shift table maps a hashed block of bytes to the distance the search can jump
  because no string holds that block nearer to the end of its first ``width`` bytes;
* where the distance is zero, the block's bucket names the strings ending there;
* each of those is compared with the text byte by byte.

Many cursors move through the text at once, so the search is a few numpy
operations per jump instead of an interpreted loop per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.words import ALNUM, lanes, pieces, split_words
from sensorcast.session import ship_package

WINDOW = 10
# Text of this many bytes is turned into one set of pattern tables (about 30
# times as large); a larger benchmark is searched for in several sets.
TABLE_BYTES = 2 << 20
CURSOR_SPAN = 2048
_MIX = np.uint64(0x9E3779B97F4A7C15)

_FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<bigint>>"


@dataclass
class PatternTable:
    """Test strings of similar length, prepared for searching."""

    width: int  # bytes of each string that the shift table covers
    block: int  # bytes in a block
    bits: int  # size of the hash, in bits
    shift: np.ndarray  # block hash -> safe jump
    bucket: np.ndarray  # block hash -> first string of its bucket; one more entry than hashes
    start: np.ndarray  # string -> its position in the benchmark's words
    length: np.ndarray  # string -> its bytes
    n_words: np.ndarray  # string -> its words

    def hash(self, eight: np.ndarray) -> np.ndarray:
        if self.block < 8:
            eight = eight & np.uint64((1 << 8 * self.block) - 1)
        return ((eight * _MIX) >> np.uint64(64 - self.bits)).astype(np.int64)


@dataclass
class Patterns:
    text: np.ndarray  # the benchmark's words
    tables: list[PatternTable]
    owner: np.ndarray  # position of a string in the words -> where its items are listed
    items: list[list[int]]


def build_patterns(rows: list[tuple[int | None, str | None]], window: int = WINDOW) -> Patterns:
    """Pattern tables for (item id, text) rows. Texts without words have no test strings."""
    texts = pa.array([text for _, text in rows], pa.large_string()).fill_null("")
    flat, ends, first = split_words(texts, ALNUM)
    begins = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else np.zeros(0, np.int64)
    strings: dict[bytes, tuple[int, int, set]] = {}
    raw = flat.tobytes()
    for (item, _), lo, hi in zip(rows, first[:-1], first[1:]):
        size = min(window, hi - lo)
        for i in range(lo, hi - size + 1 if size else lo):
            key = raw[begins[i] : ends[i + size - 1] + 1]
            strings.setdefault(key, (int(begins[i]), int(size), set()))[2].update([] if item is None else [item])
    start = np.array([s for s, _, _ in strings.values()], np.int64)
    n_words = np.array([n for _, n, _ in strings.values()], np.int64)
    length = np.array([len(k) for k in strings], np.int64)
    owner = np.zeros(len(flat) + 1, np.int64)
    owner[start] = np.arange(len(start))
    tables = []
    for scale in np.unique(np.log2(np.maximum(length, 1)).astype(int)) if len(length) else []:
        mine = np.flatnonzero(np.log2(length).astype(int) == scale)
        tables.append(_table(lanes(flat), start[mine], length[mine], n_words[mine]))
    return Patterns(flat, tables, owner, [sorted(s) for _, _, s in strings.values()])


def _table(text: np.ndarray, start: np.ndarray, length: np.ndarray, n_words: np.ndarray) -> PatternTable:
    width = int(length.min())
    block = min(8, width)
    bits = int(np.clip(np.ceil(np.log2(len(start) * (width - block + 1))) + 4, 10, 24))
    table = PatternTable(width, block, bits, np.full(1 << bits, width - block + 1, np.int32), None, None, None, None)
    for at in range(width - block + 1):
        hashed = table.hash(text[start + at])
        table.shift[hashed] = width - block - at
    order = np.argsort(hashed, kind="stable")  # of the last block of the width
    table.bucket = np.searchsorted(hashed[order], np.arange((1 << bits) + 1))
    table.start, table.length, table.n_words = start[order], length[order], n_words[order]
    return table


def search(text: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All places where test strings occur in words that single spaces follow.

    Returns positions in ``text``, the strings' words, and the strings' numbers.
    """
    found = []
    known = lanes(patterns.text)
    eight = lanes(text, spare=int(max([8, *(t.length.max() for t in patterns.tables)])) + 8)
    for table in patterns.tables:
        at = np.arange(table.width - table.block, len(text) - table.block + 1, CURSOR_SPAN)  # start of the last block
        stop = np.minimum(at + CURSOR_SPAN, len(text) - table.block + 1)
        while len(at):
            hashed = table.hash(eight[at])
            jump = table.shift[hashed]
            if len(zero := np.flatnonzero(jump == 0)):
                found.append(_confirm(text, eight, known, table, at[zero] - table.width + table.block, hashed[zero]))
            at = at + np.maximum(jump, 1)
            live = at < stop
            at, stop = at[live], stop[live]
    at, n_words, start = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return at, n_words, patterns.owner[start]


def _confirm(text, eight, known, table: PatternTable, at: np.ndarray, hashed: np.ndarray):
    """Of the strings in the positions' buckets, those that stand there as whole words."""
    begins = (at == 0) | (text[at - 1] == 0x20)
    at, hashed = at[begins], hashed[begins]
    size = table.bucket[hashed + 1] - table.bucket[hashed]
    string = np.repeat(table.bucket[hashed] + size - np.cumsum(size), size) + np.arange(size.sum())
    at = np.repeat(at, size)
    for done in range(0, int(table.length.max()), 8):
        left = np.clip(table.length[string] - done, 0, 8).astype(np.uint64)
        # 8 bytes need no mask, and a shift by 64 is undefined
        mask = np.where(left == 8, ~np.uint64(0), (np.uint64(1) << (left % np.uint64(8) * np.uint64(8))) - np.uint64(1))
        ends = np.minimum(table.start[string] + done, len(known) - 1)
        same = (eight[at + done] ^ known[ends]) & mask == 0
        at, string = at[same], string[same]
        if not len(at):
            break
    return at, table.n_words[string], table.start[string]


def scan_texts(texts: pa.Array, patterns: Patterns) -> list[dict]:
    """For each text its words, the merged word ranges that test strings cover, and their items."""
    out = []
    for piece in pieces(texts):
        flat, ends, first = split_words(piece, ALNUM)
        found = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(first)]
        at, n_words, string = search(flat, patterns)
        word = np.searchsorted(ends, at)
        text = np.searchsorted(first, word, side="right") - 1
        inside = word + n_words <= first[text + 1]
        word, text, n_words, string = word[inside], text[inside], n_words[inside], string[inside]
        if len(word):
            cover = np.zeros(len(ends) + 1, np.int64)
            np.add.at(cover, word, 1)
            np.add.at(cover, word + n_words, -1)
            hit = np.cumsum(cover[:-1]) > 0
            opens = np.zeros(len(ends) + 1, bool)
            opens[first] = True  # a range ends with its text
            opens[1:-1] |= ~hit[:-1]
            starts = np.flatnonzero(hit & opens[:-1])
            lengths = np.add.reduceat(hit, starts, dtype=np.int64)
            for t, s, n in zip(np.searchsorted(first, starts, side="right") - 1, starts, lengths):
                found[t]["spans"].append({"start": int(s - first[t]), "stop": int(s - first[t] + n)})
            for t, s in np.unique(np.stack([text, string], 1), axis=0):
                found[t]["items"].extend(patterns.items[s])
        out += found
    return out


def covered(spans: Column) -> Column:
    """Words inside at least one of the (start, stop) ranges."""
    step = lambda acc, s: F.struct(
        (acc.n + F.greatest(F.lit(0).cast("long"), s.stop - F.greatest(s.start, acc.upto))).alias("n"),
        F.greatest(acc.upto, s.stop).alias("upto"),
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(F.array_sort(spans), zero, step, lambda acc: acc.n)


def _scanner(shared: Broadcast):
    @F.arrow_udf(returnType=_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scan_texts(texts, shared.value), _found_type())

    return scan.asNondeterministic()  # so that no later step runs it again


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    into: str = "contamination",
) -> DataFrame:
    """Add a struct column: words, words inside occurrences, their ranges, and the items found.

    Fields of ``into``: ``n_words``, ``n_hit``, ``spans`` (start, stop in words) and
    ``items`` (sorted ids). Null and empty texts have no words. Items without words
    find nothing; items without an id cover words but are not listed. Repeated
    documents and items count as they stand. All columns of ``docs`` stay, except
    one that already has the name ``into``.

    The benchmark is read in sets of about ``TABLE_BYTES`` of text, so what reaches
    the driver and is broadcast at once is bounded; documents are never shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_sets = 1 + size // TABLE_BYTES
    parts = []
    for k in range(n_sets):
        mine = items.where(F.pmod(F.xxhash64("text"), F.lit(n_sets)) == k) if n_sets > 1 else items
        shared = spark.sparkContext.broadcast(build_patterns([(r.id, r.text) for r in mine.collect()], window))

        parts.append(_scanner(shared)(F.col(text_col)))
    names = [f"{into}_{k}" for k in range(n_sets)]
    while set(names) & set(docs.columns):
        names = [f"_{n}" for n in names]
    found = docs.select("*", *(p.alias(n) for p, n in zip(parts, names)))
    spans = F.concat(*(F.col(n).spans for n in names))
    return found.withColumn(
        into,
        F.struct(
            F.col(names[0]).n_words.alias("n_words"),
            covered(spans).alias("n_hit"),
            spans.alias("spans"),
            F.array_sort(F.array_distinct(F.concat(*(F.col(n)["items"] for n in names)))).alias("items"),
        ),
    ).drop(*names)


def _found_type() -> pa.DataType:
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    return pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.int64()))])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents in which no test string occurs, with their columns."""
    name = "contamination"
    while name in docs.columns:
        name = f"_{name}"
    found = find_benchmark_text(docs, benchmark, text_col, into=name)
    return found.where(F.col(name).n_hit == 0).drop(name)
