"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A 64-bit fingerprint is cut into segments of 22, 21 and 21 bits. If two
fingerprints differ in at most 4 bits, then either

* a segment has no error, and its bits are a common key, or
* all have one, so at least two segments have exactly one error each, and the
  Golay codeword indices of those two segments give a common key.

Fingerprints that share a key are compared bit by bit. Each group of equal keys
yields links that connect what is near, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.components import component_labels
from sensorcast.llm.golay import fuzzy_indices
from sensorcast.llm.tables import fresh_name, stored
from sensorcast.llm.words import VISIBLE, pieces, split_words
from sensorcast.session import ship_package

SHINGLE = 4
MAX_BITS = 4  # the keys above hold for up to 4 differing bits
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
PIECE_BYTES = 1 << 20  # of text hashed at a time; 64 counters per word need many times as much
# A task holds this many fingerprints of one key at a time.
GROUP_ROWS = 1 << 15
_LINK = "a bigint, b bigint"


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each text's shingles of words, as unsigned numbers; without words it is zero.

    A text of fewer words is one shingle. A bit is set if it is set in more than
    half of the shingles' hashes (XXH64 with seed 42); repeated shingles count each time.
    """
    out = []
    for piece in pieces(texts, PIECE_BYTES):
        flat, ends, first = split_words(piece, VISIBLE)
        begins = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
        n_words = np.diff(first)
        n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
        before = np.concatenate([[0], np.cumsum(n)])
        word = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], n)
        last = np.minimum(word + shingle, np.repeat(first[1:], n)) - 1
        raw, digest = flat.tobytes(), xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(raw[a:b], 42) for a, b in zip(begins[word].tolist(), ends[last].tolist())), np.uint64, len(word))
        counts = np.zeros((len(n), 64), np.int64)
        text = np.flatnonzero(n)
        if len(text):
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts[text] = np.add.reduceat(bits, before[text], axis=0, dtype=np.int64)
        majority = counts * 2 > n[:, None]
        out.append(np.packbits(majority, axis=1, bitorder="little").view("<u8").reshape(-1))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints: (position of the fingerprint, key), without repeats."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    rows, keys = [], []
    for kind, part in enumerate(parts):
        rows.append(np.arange(len(prints)))
        keys.append(part << 3 | kind)
    fuzzy = [fuzzy_indices(part) for part in parts]
    for kind, (i, j) in enumerate(combinations(range(len(parts)), 2), len(parts)):
        both = np.where((fuzzy[i] < 0)[:, :, None] | (fuzzy[j] < 0)[:, None, :], -1, fuzzy[i][:, :, None] << 12 | fuzzy[j][:, None, :])
        row, a, b = np.nonzero(both >= 0)
        rows.append(row)
        keys.append(both[row, a, b] << 3 | kind)
    return np.concatenate(rows), np.concatenate(keys)


def near_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions) that connect all fingerprints within ``max_bits`` of each other.

    From each fingerprint reached, only those not reached yet are compared, so a
    cluster of near copies costs one comparison per member, not one per pair.
    """
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            reached, left = left[near], left[~near]
            a.append(np.full(len(reached), at))
            b.append(reached)
            queue.extend(reached)
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, np.int64),) * 2


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 2000):
            piece = batch.slice(start, 2000)
            prints = piece["print"].to_numpy()
            row, key = keys_of(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row]), pa.array(piece["node"].to_numpy()[row])], ["key", "print", "node"])


def _links_by_key(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group. A group's rows may spread over batches."""
    held: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([batch[c].to_numpy() for c in ("key", "part", "print", "node")])
        rows = np.concatenate([*held, rows], axis=1)
        if not rows.shape[1]:
            continue
        new = np.flatnonzero((np.diff(rows[:2], axis=1) != 0).any(axis=0)) + 1
        cut = int(new[-1]) if len(new) else 0
        held = [rows[:, cut:]]
        if cut:
            yield _links(rows[:, :cut], new[:-1], max_bits)
    if held:
        rows = held[0]
        yield _links(rows, np.flatnonzero((np.diff(rows[:2], axis=1) != 0).any(axis=0)) + 1, max_bits)


def _links(rows: np.ndarray, new: np.ndarray, max_bits: int) -> pa.RecordBatch:
    start = np.concatenate([[0], new])
    size = np.diff(np.append(start, rows.shape[1]))
    prints, nodes = rows[2].view(np.uint64), rows[3]
    pairs = start[size == 2]
    pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
    a, b = [nodes[pairs]], [nodes[pairs + 1]]
    for s, n in zip(start[size > 2], size[size > 2]):
        i, j = near_links(prints[s : s + n], max_bits)
        a.append(nodes[s + i])
        b.append(nodes[s + j])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def _fingerprint(shingle: int):
    @F.arrow_udf(returnType="bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle).view(np.int64))

    return fingerprint


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """Each document's id, ``fingerprint`` (bigint) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` (4 at
    most); a component holds all that links connect, and its id is the smallest of
    its documents'. Null and empty texts have fingerprint zero and link like any
    other. Rows repeat as they do in ``docs``; a row without an id belongs to the
    component of its fingerprint.

    Equal fingerprints are one node from the start, so groups of exact copies cost
    one row. Keys with over ``GROUP_ROWS`` nodes are dealt out in blocks.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"keys cover up to {MAX_BITS} differing bits, not {max_bits}")
    ship_package(docs.sparkSession)
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"), _fingerprint(shingle)(F.col(text_col)).alias("print")))
    nodes = stored(prints.groupBy("print").agg(F.min("id").alias("node")))
    keyed = nodes.where("node is not null").mapInArrow(_emit_keys, "key bigint, print bigint, node bigint")
    links = stored(_link_groups(keyed, max_bits).distinct())
    labels = component_labels(links)
    known = stored(nodes.join(labels, "node", "left").select("print", F.coalesce("component", "node").alias("component")))
    return prints.join(known, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), F.col("component").alias("component_id"))


def _link_groups(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Links inside each key. Keys of many nodes are split: every pair of blocks of nodes is one group."""
    keyed = stored(keyed)
    large = keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
    blocks = stored(large.select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("blocks")))
    if blocks.isEmpty():
        groups = keyed.withColumn("part", F.lit(0).cast("long"))
    else:
        block = F.pmod(F.xxhash64("print"), F.col("blocks").cast("long"))
        other = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
        part = F.transform(other, lambda o: F.least(o, block) * F.col("blocks") + F.greatest(o, block))
        groups = keyed.join(blocks, "key", "left").select(
            "key", "print", "node", F.explode(F.coalesce(part, F.array(F.lit(0).cast("long")))).alias("part")
        )
    dealt = groups.select("key", "part", "print", "node").repartition("key", "part").sortWithinPartitions("key", "part")
    return dealt.mapInArrow(lambda batches: _links_by_key(batches, max_bits), _LINK)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; columns stay.

    Rows that share that id are one document: one of them stays. Rows without an id
    go if a document with one has their fingerprint; otherwise one row of each
    fingerprint stays.
    """
    found = near_duplicates(docs, id_col, text_col)
    name = fresh_name(docs, "keeper")
    keepers = stored(found.where("component_id is not null").select(F.col("component_id").alias(name)).distinct())
    kept = docs.join(keepers, docs[id_col] == keepers[name], "left_semi").dropDuplicates([id_col])
    nameless = stored(found.where("component_id is null").select(F.col("fingerprint").alias(name)).distinct())
    if nameless.isEmpty():
        return kept
    rows = docs.where(F.col(id_col).isNull()).withColumn(name, _fingerprint(SHINGLE)(F.col(text_col)))
    return kept.union(rows.join(nameless, name, "left_semi").dropDuplicates([name]).select(*docs.columns))
