"""Quality classifier learned from heuristics that overlap.

One heuristic looks for words that are typical of toxic texts in a language; it learns
them from labelled texts, if there are any. The rest needs no labels. Each heuristic looks at one measure of a text and votes "poor", votes "good" or
abstains. Over the counts of all vote patterns in the corpus, expectation-maximisation
estimates how each heuristic votes on poor and on good texts, and so how likely a
pattern is to mean poor. These probabilities label a bounded sample on which a
hashed linear model is trained; that model judges every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.linear import BITS, LinearModel, fit_linear, gram_shares
from sensorcast.llm.tables import fresh_name, stored
from sensorcast.llm.words import ALNUM, SPACE, VISIBLE, lanes, pieces, raw_bytes, split_words
from sensorcast.session import ship_package

SAMPLE_ROWS = 4000  # texts the linear model is trained on
LABELLED_ROWS = 20_000  # labelled texts from which the beginnings of toxic words are learned
START = 6  # bytes of a word's beginning, with the space after a shorter word
TYPICAL = 0.01  # share of a text's words from which a beginning counts as frequent there
TIMES = 10  # as frequent in toxic texts as in others, at least
SURE = 20.0  # log-likelihood ratio that rules out chance
ABSTAIN, POOR, GOOD = 0, 1, 2
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")


class Labeller(NamedTuple):
    """Votes ``vote`` on texts whose measure is at least ``least``."""

    measure: str
    least: float
    vote: int


LABELLERS = (
    Labeller("capitals", 0.4, POOR),  # of the ASCII letters
    Labeller("symbols", 0.04, POOR),  # of the characters that are not white space
    Labeller("marked_words", 0.15, POOR),  # words that end in a symbol
    Labeller("bare_symbols", 0.1, POOR),  # words without letters and digits
    Labeller("repeats", 0.2, POOR),  # words equal to the word before
    Labeller("echoes", 0.35, POOR),  # words equal to one of the three before
    Labeller("insults", 1e-9, POOR),  # of the words
    Labeller("toxic_starts", TYPICAL, POOR),  # words that begin as toxic texts of the language do
    Labeller("plain", 0.97, GOOD),  # letters, digits and common punctuation among what is not white space; 0 with insults or toxic beginnings
)
MEASURES = tuple(x.measure for x in LABELLERS)

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"!#$%&*+<=>@\\^_`|~{}[]")] = True
_UPPER, _LOWER = (np.isin(np.arange(256), range(a, a + 26)) for a in (65, 97))
_PLAIN = _UPPER | _LOWER | (np.arange(256) >= 128) | np.isin(np.arange(256), list(b"0123456789.,:;'\"()-+/?@"))
_FILLED = ~np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _word_keys(flat: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of words, and a number for each from its length, first and last eight bytes."""
    begins = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
    eight, size = lanes(flat), ends - begins
    mask = np.where(size >= 8, ~np.uint64(0), (np.uint64(1) << (np.minimum(size, 7) * 8).astype(np.uint64)) - np.uint64(1))
    tail = eight[np.maximum(ends - 8, begins)] & mask
    return begins, ((eight[begins] & mask) * _PRIME ^ tail) * _PRIME + size.astype(np.uint64)


_INSULT_KEYS = _word_keys(*split_words(pa.array([" ".join(INSULTS)], pa.large_string()), ALNUM)[:2])[1]


class ToxicStarts(NamedTuple):
    """Beginnings of words that are typical of toxic texts, each with the number of its language in the upper 16 bits."""

    languages: list[str]
    keys: np.ndarray

    def numbers(self, languages: pa.Array) -> np.ndarray:
        """Number of each text's language; one without beginnings has the number after the last."""
        found = pc.index_in(pc.fill_null(languages.cast(pa.string()), ""), value_set=pa.array(self.languages, pa.string()))
        return found.fill_null(len(self.languages)).to_numpy().astype(np.uint64)


NO_STARTS = ToxicStarts([], np.zeros(0, np.uint64))


def word_starts(flat: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first ``START`` bytes of each word as a number."""
    begins = np.concatenate([[0], ends[:-1] + 1]).astype(np.int64) if len(ends) else ends
    size = np.minimum(ends - begins + 1, START).astype(np.uint64)
    return lanes(flat)[begins] & ((np.uint64(1) << size * np.uint64(8)) - np.uint64(1))


def frequent_starts(texts: pa.Array) -> pa.Array:
    """For each text, the beginnings of at least ``TYPICAL`` of its words."""
    parts = [pa.array([], pa.list_(pa.int64()))]
    for piece in pieces(texts):
        flat, ends, first = split_words(piece, ALNUM)
        starts, codes = np.unique(word_starts(flat, ends), return_inverse=True)
        text = np.repeat(np.arange(len(piece)), np.diff(first))
        pair, n = np.unique(text * len(starts) + codes, return_counts=True)
        text, code = np.divmod(pair, max(len(starts), 1))
        often = n >= TYPICAL * np.diff(first)[text]
        offsets = np.searchsorted(text[often], np.arange(len(piece) + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(offsets, pa.array(starts[code[often]].astype(np.int64))))
    return pa.concat_arrays(parts)


def learn_toxic_starts(labelled: DataFrame) -> ToxicStarts:
    """Beginnings of words that are over-represented in toxic texts, by language.

    ``labelled`` has ``lang``, ``text`` and ``toxic`` (boolean). A beginning counts once
    for each text in which it is frequent.
    """
    ship_package(labelled.sparkSession)
    starts = F.arrow_udf(frequent_starts, returnType="array<bigint>")
    rows = labelled.select(F.coalesce("lang", F.lit("")).alias("lang"), F.col("toxic").cast("long").alias("toxic"), starts(F.col("text")).alias("starts"))
    rows = stored(rows.where("toxic is not null"))
    sizes = rows.groupBy("lang").agg(F.sum("toxic").alias("all_toxic"), F.sum(1 - F.col("toxic")).alias("all_other"))
    found = rows.select("lang", "toxic", F.explode("starts").alias("start")).groupBy("lang", "start")
    found = found.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")).join(F.broadcast(sizes), "lang")
    found = found.where(F.col("toxic") * (F.col("all_other") + 1) >= TIMES * (F.col("other") + 1) * F.col("all_toxic")).toPandas()
    a, b, all_a, all_b = (found[c].to_numpy(float) for c in ("toxic", "other", "all_toxic", "all_other"))
    share = (a + b) / (all_a + all_b)
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    ratio = 2 * (part(a, all_a * share) + part(b, all_b * share) + part(all_a - a, all_a * (1 - share)) + part(all_b - b, all_b * (1 - share)))
    found = found[ratio >= SURE]
    languages = sorted(set(found["lang"]))
    number = np.array([languages.index(x) for x in found["lang"]], np.uint64)
    return ToxicStarts(languages, found["start"].to_numpy(np.int64).astype(np.uint64) | number << np.uint64(8 * START))


def measure(texts: pa.Array, languages: pa.Array | None = None, toxic: ToxicStarts = NO_STARTS) -> np.ndarray:
    """The measures of each text, in the order of ``MEASURES``; zero for empty texts."""
    out = [np.zeros((0, len(MEASURES)))]
    numbers = toxic.numbers(languages) if languages is not None else np.zeros(len(texts), np.uint64)
    done = 0
    for piece in pieces(texts):
        data, offsets = raw_bytes(piece)
        per_text = lambda flags, at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
        share = lambda part, whole: part / np.maximum(whole, 1)
        upper, filled = per_text(_UPPER[data], offsets), per_text(_FILLED[data], offsets)
        flat, ends, first = split_words(piece, VISIBLE)
        begins, keys = _word_keys(flat, ends)
        n_words = np.diff(first)
        same = np.zeros((3, len(keys)), bool)
        place = np.arange(len(keys)) - np.repeat(first[:-1], n_words)
        for back in (1, 2, 3):
            same[back - 1, back:] = (keys[back:] == keys[:-back]) & (place[back:] >= back)
        inner = (flat != SPACE) & ~_SYMBOL[flat] & (ALNUM[flat] != SPACE)
        solid = np.add.reduceat(inner, begins, dtype=np.int64) if len(begins) else begins
        words, word_ends, word_first = split_words(piece, ALNUM)
        insult = np.isin(_word_keys(words, word_ends)[1], _INSULT_KEYS)
        number = np.repeat(numbers[done : done + len(piece)], np.diff(word_first))
        done += len(piece)
        typical = np.isin(word_starts(words, word_ends) | number << np.uint64(8 * START), toxic.keys)
        toxic_share = share(per_text(typical, word_first), np.diff(word_first))
        out.append(
            np.stack(
                [
                    share(upper, upper + per_text(_LOWER[data], offsets)),
                    share(per_text(_SYMBOL[data], offsets), filled),
                    share(per_text(_SYMBOL[flat[ends - 1]], first), n_words),
                    share(per_text(solid == 0, first), n_words),
                    share(per_text(same[0], first), n_words),
                    share(per_text(same.any(axis=0), first), n_words),
                    share(per_text(insult, word_first), np.diff(word_first)),
                    toxic_share,
                    share(per_text(_PLAIN[data], offsets), filled) * (per_text(insult, word_first) == 0) * (toxic_share < TYPICAL),
                ],
                axis=1,
            )
        )
    return np.concatenate(out)


def cast_votes(measures: np.ndarray) -> np.ndarray:
    """The votes of all labellers on texts (rows)."""
    return np.stack([np.where(measures[:, i] >= x.least, x.vote, ABSTAIN) for i, x in enumerate(LABELLERS)], axis=1)


@dataclass
class LabelModel:
    """How labellers vote: P(vote | class) by labeller, vote and class (0 good, 1 poor), and the classes' shares."""

    votes: np.ndarray
    shares: np.ndarray

    def poor(self, votes: np.ndarray) -> np.ndarray:
        """Probability that texts with these votes are poor."""
        log = np.log(self.shares) + sum(np.log(self.votes[j, votes[:, j]]) for j in range(votes.shape[1]))
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over vote patterns and their counts. It starts from: poor is what any labeller calls poor."""
    poor = np.where((votes == POOR).any(axis=1), 0.95, 0.05)
    for _ in range(rounds):
        weight = np.stack([1 - poor, poor], axis=1) * counts[:, None]
        table = np.stack([[weight[votes[:, j] == v].sum(axis=0) for v in (ABSTAIN, POOR, GOOD)] for j in range(votes.shape[1])])
        total = weight.sum(axis=0)
        model = LabelModel((table + 0.1) / (total + 0.3), (total + 1) / (total.sum() + 2))
        poor = model.poor(votes)
    return model


def _features(measures: np.ndarray) -> np.ndarray:
    """For the linear model: the labellers' votes as flags."""
    return (cast_votes(measures) != ABSTAIN).astype(float)


class QualityModel(NamedTuple):
    linear: LinearModel
    toxic: ToxicStarts


def _language(lang_col: str | None) -> Column:
    return F.col(lang_col) if lang_col else F.lit("")


def fit_quality_model(
    docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS, lang_col: str | None = None, labelled: DataFrame | None = None
) -> QualityModel | None:
    """The model for a corpus, or None if it has no documents.

    ``labelled`` teaches how toxic words begin (see ``learn_toxic_starts``). Votes are counted over all documents. About ``sample_rows`` of them, chosen by the
    hash of their text, train the linear model.
    """
    ship_package(docs.sparkSession)
    n_votes = 3 ** np.arange(len(LABELLERS))
    toxic = learn_toxic_starts(labelled) if labelled is not None else NO_STARTS

    @F.arrow_udf(returnType="int")
    def pattern(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return pa.array((cast_votes(measure(texts, languages, toxic)) @ n_votes).astype(np.int32))

    @F.arrow_udf(returnType="struct<shares: binary, measures: binary>")
    def example(texts: pa.Array, languages: pa.Array) -> pa.Array:
        columns = [pa.array([row.tobytes() for row in x], pa.binary()) for x in (gram_shares(texts), measure(texts, languages, toxic))]
        return pa.StructArray.from_arrays(columns, ["shares", "measures"])

    text = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), _language(lang_col).alias("lang"))
    counts = text.groupBy(pattern("text", "lang").alias("pattern")).count().toPandas()  # one row per pattern, at most 3^9
    if not len(counts):
        return None
    model = fit_label_model(counts["pattern"].to_numpy()[:, None] // n_votes % 3, counts["count"].to_numpy(float))
    one_in = max(1, int(counts["count"].sum()) // sample_rows)
    sample = text.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0) if one_in > 1 else text
    # A text that a large part of the corpus repeats is one example.
    rows = sample.distinct().limit(2 * sample_rows).select(example("text", "lang").alias("x")).select("x.*").collect()
    if not rows:
        rows = text.limit(1).select(example("text", "lang").alias("x")).select("x.*").collect()
    shares = np.frombuffer(b"".join(r.shares for r in rows), np.float32).reshape(-1, 1 << BITS)
    measures = np.frombuffer(b"".join(r.measures for r in rows)).reshape(-1, len(MEASURES))
    poor = model.poor(cast_votes(measures))
    return QualityModel(fit_linear(shares, np.stack([1 - poor, poor], axis=1), _features(measures)), toxic)


def score_quality(
    docs: DataFrame,
    text_col: str = "text",
    into: str = "quality",
    model: QualityModel | None = None,
    lang_col: str | None = None,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Add the probability that a text is good, as ``into``.

    Texts are poor if they shout, are full of symbols, repeat themselves or insult. Null
    texts count as empty. Other columns stay, except one already named ``into``. Without
    a ``model``, one is fitted to these documents first. Insults outside a short English
    list are known only from ``labelled`` texts (``lang``, ``text``, ``toxic``).
    """
    model = model or fit_quality_model(docs, text_col, lang_col=lang_col, labelled=labelled)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few thousand weights

    @F.arrow_udf(returnType="double")
    def good(texts: pa.Array, languages: pa.Array) -> pa.Array:
        linear, toxic = shared.value
        return pa.array(linear.posteriors(texts, _features(measure(texts, languages, toxic)))[:, 0])

    return docs.withColumn(into, good.asNondeterministic()(F.col(text_col), _language(lang_col)))


def keep_good(
    docs: DataFrame, text_col: str = "text", least: float = 0.5, lang_col: str | None = None, labelled: DataFrame | None = None
) -> DataFrame:
    """The documents that are good with a probability of at least ``least``; columns stay."""
    name = fresh_name(docs, "quality")
    return score_quality(docs, text_col, into=name, lang_col=lang_col, labelled=labelled).where(F.col(name) >= least).drop(name)
