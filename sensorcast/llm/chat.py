"""Chat formatting with a loss mask that is aligned to tokens by character offsets.

A conversation is rendered as one text, encoded once, and the tokens that lie in
assistant turns are found by binary search of the turns' spans in the tokens'
offsets. Three control strings mark a turn::

    <|turn|>ROLE<|text|>TEXT<|end|>

They are single tokens, so no token crosses the border of a text. Inside roles and
texts a backslash goes between ``<`` and ``|`` (and one more where backslashes stand
there already), so they can hold no control string, and taking one backslash out
gives the original back.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.session import ship_package

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
VOCABULARY = "byte_bpe_50k.json"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where its assistant texts start and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`render` was given."""
    turns = formatted.split(TURN)[1:]
    return [tuple(unescape(x) for x in turn.removesuffix(END).split(TEXT)) for turn in turns]


def loss_mask(starts: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens start inside one of the sorted spans."""
    mask = np.zeros(len(starts), bool)
    for lo, hi in np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2)):
        mask[lo:hi] = True
    return mask


class ChatTokenizer:
    """A byte-level vocabulary with the three control tokens added."""

    _ready: dict[int, ChatTokenizer] = {}

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        from tokenizers.processors import ByteLevel

        self.inner = Tokenizer.from_str(vocabulary)
        self.inner.post_processor = ByteLevel(trim_offsets=False)
        self.inner.add_special_tokens([TURN, TEXT, END])

    @classmethod
    def of(cls, vocabulary: str) -> ChatTokenizer:
        """One tokenizer for each vocabulary and worker."""
        key = hash(vocabulary)
        if key not in cls._ready:
            cls._ready[key] = cls(vocabulary)
        return cls._ready[key]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids and the character each token starts at."""
        coded = self.inner.encode(text, add_special_tokens=False)
        return np.array(coded.ids, np.int32), np.array([a for a, _ in coded.offsets], np.int64)

    def decode(self, ids) -> str:
        return self.inner.decode(list(ids), skip_special_tokens=False)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text. ``folder`` defaults to environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


_TURN = "struct<role: string, text: string>"


def format_chats(
    messages: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", tokenizer_dir: str | None = None
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, ``tokens`` and ``loss`` (one flag per token).

    The loss covers the texts of assistant turns and nothing else. Null roles and texts
    are empty; turns without a number come first; equal numbers are ordered by role and
    text. Repeated messages all count. Messages without a conversation id are one
    conversation. A conversation is a training example, so its messages meet in one task.
    """
    spark = messages.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))  # one vocabulary file

    @F.arrow_udf(returnType="struct<formatted: string, tokens: array<int>, loss: array<boolean>>")
    def encode(chats: pa.Array) -> pa.Array:
        tokenizer = ChatTokenizer.of(vocabulary.value)
        out = []
        for turns in chats:
            formatted, spans = render([(t["role"].as_py(), t["text"].as_py()) for t in turns])
            ids, starts = tokenizer.encode(formatted)
            out.append((formatted, ids, loss_mask(starts, spans)))
        text, ids, loss = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))], ["formatted", "tokens", "loss"])

    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    chats = messages.groupBy(F.col(conv_col).alias("chat")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    coded = chats.select("chat", encode.asNondeterministic()(turns).alias("coded"))
    return coded.select(F.col("chat").alias(conv_col), "coded.*")


def read_back(chats: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add ``turns`` (role and text), parsed from the formatted text, and ``learned``, the text decoded from the tokens under the loss."""
    spark = chats.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    @F.arrow_udf(returnType=f"array<{_TURN}>")
    def turns(formatted: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([[{"role": r, "text": t} for r, t in parse(x)] for x in formatted.to_pylist()], kind)

    @F.arrow_udf(returnType="string")
    def learned(tokens: pa.Array, loss: pa.Array) -> pa.Array:
        tokenizer = ChatTokenizer.of(vocabulary.value)
        out = []
        for t, m in zip(tokens, loss):
            ids, borders = t.values.to_numpy(), np.flatnonzero(np.diff(m.values.to_numpy(zero_copy_only=False), prepend=False, append=False))
            # Each text by itself: the end of one and the start of the next could look like an escape.
            out.append("".join(unescape(tokenizer.decode(ids[lo:hi])) for lo, hi in borders.reshape(-1, 2)))
        return pa.array(out, pa.string())

    return chats.select("*", turns(F.col("formatted")).alias("turns"), learned(F.col("tokens"), F.col("loss")).alias("learned"))
