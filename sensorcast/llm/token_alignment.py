"""Which tokens of two tokenizers cover the same text, and how often each pair of tokens meets.

Both tokenizers encode the same bytes. Wherever tokens of both end at one byte, a group
ends; the tokens of a group cover the same bytes. Most groups hold one token of each
side, in long runs. The index of a token in one sequence then lies at a fixed shift from
its partner's, so a run is skipped by comparing slices of the two arrays of token ends
at that shift, each slice twice as long as the one before. Where a run stops, the side
that is behind steps on until both meet, and the shift is taken anew.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorcast.llm.tables import stored
from sensorcast.llm.words import pieces
from sensorcast.session import ship_package

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# How the byte-level vocabulary cuts text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 2 << 20  # of text aligned at a time; a longer text is a chunk of its own
WIDE_GROUP = 1 << 10  # links from which a group's equal tokens are counted before they are paired


def align_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each group holds of either side.

    ``a`` and ``b`` are the ascending positions at which tokens end; their last ones are equal.
    """
    raw_a, raw_b, size = a.tobytes(), b.tobytes(), a.itemsize
    at_a, at_b = memoryview(a), memoryview(b)

    def equal(i: int, j: int, n: int) -> bool:
        return raw_a[i * size : (i + n) * size] == raw_b[j * size : (j + n) * size]

    runs = []  # of common ends: first index in a, in b, and how many follow one another
    i = j = 0
    while i < len(a):
        while at_a[i] != at_b[j]:
            if at_a[i] < at_b[j]:
                i += 1
            else:
                j += 1
        run, step, most = 1, 1, min(len(a) - i, len(b) - j)
        while run + step <= most and equal(i + run, j + run, step):
            run += step
            step *= 2
        while step:  # the last slice was too long, or not all equal
            if run + step <= most and equal(i + run, j + run, step):
                run += step
            step //= 2
        runs.append((i, j, run))
        i += run
        j += run
    first_a, first_b, n = np.array(runs, np.int64).reshape(-1, 3).T
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.diff(np.repeat(first_a, n) + inside, prepend=-1), np.diff(np.repeat(first_b, n) + inside, prepend=-1)


class Tokenizers:
    """A byte-level and a piece vocabulary, with the bytes of each token."""

    _ready: dict[int, Tokenizers] = {}

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        words = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=words, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        by_rank = {rank: word for word, rank in words.items()}
        self.bytes_a = [by_rank.get(i, b"") for i in range(max(by_rank) + 1)]
        self.bytes_b = [self._bytes_of(i) for i in range(self.b.get_piece_size())]
        self.len_a, self.len_b = (np.array([len(x) for x in table], np.int64) for table in (self.bytes_a, self.bytes_b))
        # Each id as it is written inside and at the end of its side of a group.
        self.written_a = [b"%d%c" % (i, mark) for i in range(len(self.bytes_a)) for mark in b",|"]
        self.written_b = [b"%d%c" % (i, mark) for i in range(len(self.bytes_b)) for mark in b",;"]

    def _bytes_of(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    @classmethod
    def of(cls, files: tuple[bytes, bytes]) -> Tokenizers:
        """One pair for each pair of files and worker."""
        key = hash(files)
        if key not in cls._ready:
            cls._ready[key] = cls(*files)
        return cls._ready[key]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both sides for each text with a space before it; none if one side doesn't keep its bytes."""
        a = [self.a.encode_ordinary(f" {t}") if t else [] for t in texts]
        b = [ids if t else [] for ids, t in zip(self.b.encode(texts, num_threads=1), texts)]
        for k, text in enumerate(texts):
            data = b" " + text.encode()
            if text and not data == b"".join(map(self.bytes_a.__getitem__, a[k])) == b"".join(map(self.bytes_b.__getitem__, b[k])):
                a[k], b[k] = [], []
        return a, b


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each text has."""
    n = np.array([len(x) for x in ids], np.int64)
    return np.concatenate([np.asarray(x, np.int32) for x in ids]) if n.sum() else np.zeros(0, np.int32), n


def links(ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of tokens that share a group: (group, a id << 32 | b id, how often)."""
    start_a, start_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    wide = n_a * n_b >= WIDE_GROUP
    size = np.where(wide, 0, n_a * n_b)
    group = np.repeat(np.arange(len(size)), size)
    inside = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    row, column = np.divmod(inside, n_b[group])
    pair = ids_a[start_a[group] + row].astype(np.int64) << 32 | ids_b[start_b[group] + column]
    out = [(group, pair, np.ones(len(pair), np.int64))]
    for g in np.flatnonzero(wide):
        a, times_a = np.unique(ids_a[start_a[g] : start_a[g] + n_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[start_b[g] : start_b[g] + n_b[g]], return_counts=True)
        pair = (a.astype(np.int64)[:, None] << 32 | b).ravel()
        out.append((np.full(len(pair), g), pair, np.outer(times_a, times_b).ravel()))
    return tuple(np.concatenate(x) for x in zip(*out))


@dataclass
class Aligned:
    """The alignment of a chunk of texts."""

    groups: list[bytes]  # of each text, written out
    numbers: np.ndarray  # tokens of either side and groups of each text
    pairs: np.ndarray  # all pairs of ids, ascending
    text: np.ndarray  # which text holds a pair,
    pair: np.ndarray  # its position in pairs,
    times: np.ndarray  # and how often


def align_texts(tokenizers: Tokenizers, texts: list[str]) -> Aligned:
    """Texts follow one another in one long alignment, as every text ends a token on both sides."""
    (ids_a, in_a), (ids_b, in_b) = map(_flat, tokenizers.encode(texts))
    n_a, n_b = align_ends(np.cumsum(tokenizers.len_a[ids_a]), np.cumsum(tokenizers.len_b[ids_b]))
    after_a, after_b = np.cumsum(n_a), np.cumsum(n_b)
    text_of = np.searchsorted(np.cumsum(in_a), after_a)  # by the last token of each group
    n_groups = np.bincount(text_of, minlength=len(texts))

    # The tokens of both sides in the order in which groups are written.
    order = np.empty(len(ids_a) + len(ids_b), np.int64)
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[after_a - 1] = last_b[after_b - 1] = 1
    order[np.arange(len(ids_a)) + np.repeat(after_b - n_b, n_a)] = 2 * ids_a.astype(np.int64) + last_a
    order[np.arange(len(ids_b)) + np.repeat(after_a, n_b)] = 2 * (ids_b.astype(np.int64) + len(tokenizers.bytes_a)) + last_b
    written = tokenizers.written_a + tokenizers.written_b
    ends = np.cumsum(in_a + in_b).tolist()
    groups = [b"".join(map(written.__getitem__, order[lo:hi].tolist()))[:-1] for lo, hi in zip([0, *ends], ends)]

    group, pair, times = links(ids_a, ids_b, n_a, n_b)
    pairs, at = np.unique(pair, return_inverse=True)
    held, which = np.unique(text_of[group] * max(len(pairs), 1) + at, return_inverse=True)
    text, pair = np.divmod(held, max(len(pairs), 1))
    return Aligned(groups, np.stack([in_a, in_b, n_groups]), pairs, text, pair, np.bincount(which, times, len(held)).astype(np.int64))


def _pack(**columns) -> bytes:
    """Columns of any lengths as one compressed value."""
    batch = pa.RecordBatch.from_arrays([pa.array([c], pa.list_(pa.array(c).type)) for c in columns.values()], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(value: pa.Scalar) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(value.as_buffer()).read_next_batch()
    return {name: column[0].values for name, column in zip(batch.schema.names, batch.columns)}


def _align_chunks(batches: Iterator[pa.RecordBatch], files) -> Iterator[pa.RecordBatch]:
    tokenizers, chunk = Tokenizers.of(files.value), TaskContext.get().partitionId() << 32
    for batch in batches:
        done = 0
        for piece in pieces(batch["text"], CHUNK_BYTES):
            found = align_texts(tokenizers, piece.to_pylist())
            ids = batch["id"].slice(done, len(piece))
            done += len(piece)
            packed = _pack(groups=pa.array(found.groups, pa.binary()), a=found.numbers[0], b=found.numbers[1], n=found.numbers[2], text=found.text.astype(np.int32), pair=found.pair.astype(np.int32), times=found.times)
            docs = np.bincount(found.pair, minlength=len(found.pairs))
            columns = [pa.array([chunk]), *(pa.array([c], pa.list_(c.type)) for c in (ids, pa.array(found.pairs), pa.array(docs))), pa.array([packed], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "pairs", "docs", "packed"])
            chunk += 1


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows hold one chunk each, with the corpus-wide counts of its pairs."""
    for batch in batches:
        for row in range(len(batch)):
            ids, chunk = batch["ids"][row].values, _unpack(batch["packed"][row])
            count, best = np.zeros((2, len(batch["pairs"][row])), np.int64)
            if batch["counts"][row].is_valid:
                known = batch["counts"][row].values
                at = known.field("at").to_numpy()
                count[at], best[at] = known.field("docs").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
            text, pair, times = (chunk[c].to_numpy() for c in ("text", "pair", "times"))
            sums = np.zeros((3, len(ids)), np.int64)
            first = np.flatnonzero(np.diff(text, prepend=-1))  # links are sorted by text
            if len(first):
                sums[:, text[first]] = np.add.reduceat(times * np.stack([np.ones(len(pair), np.int64), best[pair], count[pair]]), first, axis=1)
            numbers = [chunk["a"], chunk["b"], chunk["n"], *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays([ids, *numbers, pc.cast(chunk["groups"], pa.string())], ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Per row its id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    A is the byte-level vocabulary, B the piece vocabulary; both are files of ``tokenizer_dir``
    (default: environment variable TOKENIZER_DIR) and encode the text after one space. Two tokens
    are linked if they share a group. The count of a pair of ids is the number of rows that
    link it. ``n_best`` counts links whose pair has the highest count of all pairs of its A id,
    ties included; ``count_sum`` adds up the counts of all links. ``groups`` is the alignment:
    ids of A and B by group, as in ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts whose bytes a tokenizer doesn't keep, have zeros and an
    empty ``groups``. Repeated rows and ids count like any other. Other columns are not read.

    Texts are encoded once, in chunks of about ``CHUNK_BYTES``. A chunk asks for the counts of
    its different pairs only, so the join on pairs holds a frequent pair once per chunk.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_VOCABULARY, PIECE_VOCABULARY):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    files = spark.sparkContext.broadcast(tuple(files))  # two vocabulary files
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    chunks = stored(rows.mapInArrow(lambda x: _align_chunks(x, files), f"chunk bigint, ids array<{kind}>, pairs array<bigint>, docs array<bigint>, packed binary"))

    counts = chunks.select(F.explode(F.arrays_zip("pairs", "docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.docs").alias("docs"))
    # The pairs of one A id are at most as many as B has ids.
    highest = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "docs", (F.col("docs") == highest).alias("best"))
    asked = chunks.select("chunk", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
    answers = asked.groupBy("chunk").agg(F.collect_list(F.struct("at", "docs", "best")).alias("counts"))
    results = chunks.select("chunk", "ids", F.col("pairs"), "packed").join(answers, "chunk", "left")
    numbers = ", ".join(f"{c} bigint" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return results.mapInArrow(_count_links, f"id {kind}, {numbers}, groups string").withColumnRenamed("id", id_col)
