"""Documents whose sets of word shingles overlap by at least a given share, found exactly.

Sets are compared only with sets of nearly their size, so they are dealt into bands of
sizes, and each set is indexed in its own band and, if its size is near, in the next
larger one. Two linked sets of a band differ in at most H shingles. A band cuts the universe of shingles into
segments by hash, and each segment is given 1 or 2, so that the numbers add up to H + 1.
If every segment differed in at least as many shingles as it is given, there would be
more than H differences. So two linked sets have a segment given 1 in which they agree,
or one given 2 in which they differ in one shingle at most. The keys of a set are
therefore its part in every segment, and for segments given 2 also that part without
each one of its shingles. How many segments are given 2 is chosen by their cost: they
make parts larger, which fewer other documents share, but take a key per shingle.

Documents that share a key are candidates; their whole sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.components import component_labels
from sensorcast.llm.tables import stored, written
from sensorcast.llm.words import VISIBLE, pieces, split_words
from sensorcast.session import ship_package

SHINGLE = 3
PERCENT = 90  # least share of two sets' union that both hold
PIECE_BYTES = 1 << 20  # of text hashed at a time
SKETCH_BITS = 256
BAND_STEPS = 3  # times that the size of linked sets can grow within a band
# The cost of an index: documents that share passages, and the share of their text in them.
SHARERS, SHARED = 1000, 0.5
# Pairs per row of the index that are compared outright. Above this, groups are linked through further single members.
DIRECT_PAIRS = 8
MAX_TURNS = 8
BROADCAST_ROWS = 1 << 20  # ids, of 8 bytes each


@cache
def bands(percent: int, most: int) -> np.ndarray:
    """Bands of sizes up to ``most``: (first size, segments, segments given 2, least size that can be linked to the band).

    There are no segments where only equal sets are linked. A set linked to one of a band
    has a size of that band or of the one before or after it.
    """
    first, out = 1, []
    while True:
        next_first = first
        for _ in range(BAND_STEPS):
            next_first = max(next_first + 1, 100 * (next_first - 1) // percent + 1)
        apart = 2 * (next_first - 1) * (100 - percent) // (100 + percent)

        twos = np.arange((apart + 1) // 2 + 1)
        segments = apart + 1 - twos
        part = (next_first - 1) / segments  # shingles in a segment
        chance = (segments - twos) * SHARED**part + twos * part * SHARED ** np.maximum(part - 1, 0)
        best = int(np.argmin(segments + twos * part + SHARERS * chance))
        least = -(-first * percent // 100)
        out.append((first, segments[best], best, least) if apart else (first, 0, 0, least))
        if first > most:
            return np.array(out, np.int64)
        first = next_first


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text as ascending hashes, all in a row, and how many each text has.

    A text of fewer words is one shingle; one without words has none.
    """
    flat, ends, first = split_words(texts, VISIBLE)
    begins = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
    words = np.diff(first)
    n = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    word = np.arange(len(text)) + np.repeat(first[:-1] - (np.cumsum(n) - n), n)
    last = np.minimum(word + shingle, np.repeat(first[1:], n)) - 1
    raw, digest = flat.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b]) for a, b in zip(begins[word].tolist(), ends[last].tolist())), np.uint64, len(word))
    order = np.lexsort((hashes, text))
    hashes = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(n))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def segment_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each set: (position of the set, key)."""
    table = bands(percent, 1 << int(sizes.max(initial=0)).bit_length())
    own = np.searchsorted(table[:, 0], sizes, side="right") - 1
    start, total = np.cumsum(sizes) - sizes, np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=total[1:])
    rows, keys = [], []
    for shift in (0, 1):
        band = own + shift
        segments, twos = np.where((sizes > 0) & (sizes >= table[band, 3]), table[band, 1:3].T, 0)
        row = np.repeat(np.arange(len(sizes)), segments)
        offset = np.cumsum(segments) - segments
        segment = np.arange(len(row)) - offset[row]
        salt = _mixed((band[row] << 32 | segment).astype(np.uint64) + np.uint64(1))
        # Hashes ascend and segments are ranges of hashes, so a segment's shingles lie side by side.
        held = np.repeat(segments > 0, sizes)
        place = (hashes[held] >> np.uint64(32)) * np.repeat(segments, sizes)[held].astype(np.uint64) >> np.uint64(32)
        place = place.astype(np.int64) + np.repeat(offset, sizes)[held]
        n = np.bincount(place, minlength=len(row))
        before = np.cumsum(n) - n
        skipped = start - (np.cumsum(np.where(segments > 0, sizes, 0)) - np.where(segments > 0, sizes, 0))
        low = before + skipped[row]
        part = total[low + n] - total[low]
        rows.append(row)
        keys.append(_mixed(part + salt))
        double = (segment < twos[row])[place]
        rows.append(row[place[double]])
        keys.append(_mixed(part[place[double]] - hashes[held][double] + salt[place[double]]))
    return np.concatenate(rows), np.concatenate(keys)


def _sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A bit is set if an odd number of the set's shingles fall on it. Two sets differ in at least as many shingles as bits."""
    spot = np.repeat(np.arange(len(sizes)), sizes) * SKETCH_BITS + (hashes % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(spot, minlength=len(sizes) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool).reshape(-1, SKETCH_BITS), axis=1).view(np.int64)


def _lists(row: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    values = values[np.argsort(row, kind="stable")].view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]), pa.int32()), pa.array(values))


def _index(shingle: int, percent: int):
    @F.arrow_udf(returnType="struct<size: bigint, digest: binary, keys: array<bigint>, sketch: array<bigint>>")
    def index(texts: pa.Array) -> pa.Array:
        out = []
        for piece in pieces(texts, PIECE_BYTES):
            hashes, sizes = shingle_sets(piece, shingle)
            ends = np.cumsum(sizes).tolist()
            digests = [xxhash.xxh3_128_digest(hashes[lo:hi].tobytes()) for lo, hi in zip([0, *ends], ends)]
            sketch = _sketches(hashes, sizes)
            columns = [pa.array(sizes), pa.array(digests, pa.binary()), _lists(*segment_keys(hashes, sizes, percent), len(sizes)), _lists(np.repeat(np.arange(len(sizes)), sketch.shape[1]), sketch.ravel(), len(sizes))]
            out.append(pa.StructArray.from_arrays(columns, ["size", "digest", "keys", "sketch"]))
        longs = pa.list_(pa.int64())
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("size", pa.int64()), ("digest", pa.binary()), ("keys", longs), ("sketch", longs)]))

    return index


def _repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key comes twice, and those of the first and the last key, which may go on elsewhere."""
    held, same = None, True  # the last row so far, and whether it stays whatever follows
    for batch in batches:
        if not len(batch):
            continue
        key = batch["key"].to_numpy()
        equal = key[1:] == key[:-1]
        before = held is None or bool(key[0] == held["key"][0].as_py())
        if held is not None and (same or before):
            yield held
        stays = np.concatenate([[before], equal]) | np.concatenate([equal, [False]])
        yield batch.slice(0, len(batch) - 1).filter(pa.array(stays[:-1]))
        held, same = batch.slice(len(batch) - 1), bool(stays[-1])
    if held is not None:
        yield held


def _sets(shingle: int):
    @F.arrow_udf(returnType="array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        out = []
        for piece in pieces(texts, PIECE_BYTES):
            hashes, sizes = shingle_sets(piece, shingle)
            out.append(_lists(np.repeat(np.arange(len(sizes)), sizes), hashes, len(sizes)))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return sets


def overlapping_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Each row's id, ``n_shingles`` and ``component_id``.

    Two documents are linked if at least ``percent`` per cent of the shingles of both together
    are in both; a component holds all that links connect, and its id is the smallest of its
    documents'. Words are split at white space and compared without regard to the case of A-Z.
    Null texts and texts without words have no shingles and no links. Repeated rows repeat.
    Rows with words that share an id are linked. A row without an id makes no links; its
    component is that of an equal set that has an id, or null.

    Equal sets are one node from the start. The nodes that share a key are first compared with
    one of them, and again with another for as long as many pairs are left and that halves them
    (``MAX_TURNS`` turns at most); nodes that are then in one component are not compared again, all others are.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"a share from 50 to 100 per cent, not {percent}")
    ship_package(docs.sparkSession)
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(named.select("id", _index(shingle, percent)(F.col("text")).alias("i")).select("id", "i.*"))
    sets = rows.where("size > 0 and id is not null").groupBy("digest")
    nodes = stored(sets.agg(F.min("id").alias("node"), F.min_by(F.struct("size", "sketch"), "id").alias("i")).select("digest", "node", "i.*"))

    # Ranges of keys and nodes, so that a key of many nodes is spread as well.
    keyed = sets.agg(F.min("id").alias("node"), F.min_by("keys", "id").alias("keys")).select(F.explode("keys").alias("key"), "node")
    keyed = keyed.repartitionByRange("key", "node").sortWithinPartitions("key", "node")
    members = stored(keyed.mapInArrow(_repeated_keys, keyed.schema))
    met = stored(members.select("node").distinct())
    sketches = nodes.join(met, "node", "left_semi").select("node", "size", "sketch")
    members = stored(members.join(sketches, "node"))
    # With few nodes left, their ids go to the texts; otherwise the texts are shuffled to them.
    wanted = F.broadcast(met) if met.count() <= BROADCAST_ROWS else met
    texts = named.join(wanted, named.id == wanted.node).select("node", "text")
    sets = stored(texts.select("node", _sets(shingle)(F.col("text")).alias("shingles")))

    labels = component_labels(_links(members, sets, percent).union(_same_id(rows, nodes)))
    known = nodes.join(labels, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component"))
    return rows.select("id", "size", "digest").join(known, "digest", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), own.alias("component_id"))


def _same_id(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links between the sets of rows that share an id."""
    own = rows.where("size > 0 and id is not null")
    repeated = own.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low < high").select("id")
    held = own.join(repeated, "id").join(nodes.select("digest", "node"), "digest")
    return held.select(F.col("node").alias("a"), F.col("id").alias("b"))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose sets overlap enough."""
    found, rows, before = [], members.count(), float("inf")
    side = lambda name: F.struct("node", "size", "sketch", "component").alias(name)
    groups = members.withColumn("component", F.col("node"))
    for turn in range(MAX_TURNS + 1):
        one = F.min_by(F.struct("node", "size", "sketch", "component"), F.xxhash64("node", F.lit(turn)))
        keys = groups.groupBy("key").agg(one.alias("a"), F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        keys = stored(keys.where("low < high"))
        pairs = keys.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
        if turn and (turn == MAX_TURNS or pairs <= DIRECT_PAIRS * rows or pairs > before / 2):
            open_groups = stored(groups.join(keys.select("key"), "key", "left_semi").select("key", side("b")))
            near = open_groups.withColumnRenamed("b", "a").join(open_groups, "key").where("a.node < b.node")
            return reduce(DataFrame.union, [*found, _verified(near, sets, percent)])
        before = pairs
        found.append(_verified(groups.select("key", side("b")).join(keys.select("key", "a"), "key"), sets, percent))
        # That member has met its whole group, so it leaves; groups of two are done.
        left = groups.drop("component").join(keys.where("n > 2").select("key", F.col("a.node").alias("met")), "key").where("node <> met").drop("met")
        labels = component_labels(reduce(DataFrame.union, found))
        groups = stored(left.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))


def _verified(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs of nodes in different components, those whose sets overlap enough."""
    apart = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    both = F.col("a.size") + F.col("b.size")
    possible = (F.col("a.component") != F.col("b.component")) & (apart * (100 + percent) <= both * (100 - percent))
    pairs = near.where(possible).select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    common = F.size(F.array_intersect("of_a", "of_b"))
    overlap = common * 100 >= (F.size("of_a") + F.size("of_b") - common) * percent
    return written(pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b").where(overlap).select("a", "b"))
