"""Mixing documents to target domain weights with soft domain membership.

A classifier trained on labelled documents gives every document a probability for
each domain. Rates (expected copies) are then chosen so that the expected tokens of
each domain match the targets: non-negative least squares over all documents, by
accelerated projected gradient steps. A pass over the corpus sums up the domains'
tokens at the current rates; the next step depends on these few sums alone, so a
document's rate can be worked out anywhere from its domain probabilities.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.linear import BITS, LinearModel, fit_linear, gram_shares
from sensorcast.llm.tables import fresh_name, stored
from sensorcast.llm.words import VISIBLE, pieces, split_words
from sensorcast.session import ship_package

LABELLED_ROWS = 4000  # labelled documents the classifier is trained on
TOLERANCE = 1e-5  # share of all tokens by which a domain may miss its target
MAX_PASSES = 200


def count_tokens(texts: pa.Array) -> np.ndarray:
    """Words between white space in each text."""
    return np.concatenate([np.zeros(0, np.int64), *(np.diff(split_words(piece, VISIBLE)[2]) for piece in pieces(texts))])


class Rates:
    """Projected gradient steps, remembered as the gaps to the targets that led to them.

    All documents start at rate 1. In step s the rate of a document with domain
    probabilities p moves by -step * p.gap_s from its extrapolated value and is cut at 0.
    """

    def __init__(self, gram: np.ndarray):
        """``gram``: sum of p p' over documents, weighted by their shares of all tokens."""
        values = np.linalg.eigvalsh(gram)
        self.step = 1 / max(values[-1], 1e-12)
        root = np.sqrt(max(values[0], 1e-3 * values[-1]) * self.step)
        self.momentum = (1 - root) / (1 + root)
        self.gaps: list[np.ndarray] = []

    def of(self, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rates of documents, and the extrapolated values at which the next gap is measured."""
        rate = ahead = np.ones(len(p))
        for gap in self.gaps:
            new = np.maximum(0, ahead - self.step * (p @ gap))
            ahead, rate = new + self.momentum * (new - rate), new
        return rate, ahead


def fit_domains(labelled: DataFrame, domains: list[str], text_col: str, domain_col: str, rows: int = LABELLED_ROWS) -> LinearModel:
    """A classifier for ``domains`` from at most ``rows`` labelled documents, chosen by hash."""

    @F.arrow_udf(returnType="binary")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in gram_shares(texts)], pa.binary())

    usable = labelled.select(F.col(domain_col).alias("domain"), F.col(text_col).alias("text")).where(F.col("domain").isin(domains) & (F.length("text") > 0))
    one_in = max(1, usable.count() // rows)
    if one_in > 1:
        usable = usable.where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)
    examples = usable.limit(2 * rows).select("domain", shares(F.col("text")).alias("shares")).collect()
    x = np.frombuffer(b"".join(r.shares for r in examples), np.float32).reshape(-1, 1 << BITS)
    if not len(x):
        return LinearModel(np.zeros((1 << BITS, len(domains)), np.float32), np.zeros((0, len(domains))), np.zeros(len(domains)))
    return fit_linear(x, np.eye(len(domains))[[domains.index(r.domain) for r in examples]])


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    text_col: str = "text",
    domain_col: str = "domain",
    into: str = "mix",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a struct column: ``tokens``, ``domains`` (probabilities, in the order of ``targets``), ``rate`` and ``copies``.

    ``targets`` gives each domain's weight in the mix; the mix has as many tokens as the
    corpus. ``rate`` is the number of copies to expect of a document, and ``copies`` rounds
    it up or down by a hash of id and text, so that sums keep their expectation even if
    many documents have the same text. Rows without an id draw by their place in the input. Every
    document stays, once, with its columns, except one already named ``into``. Null texts
    are empty and have no tokens. ``labelled`` has text and domain; rows with another
    domain, or none, are ignored, and without any row all domains are equally likely.
    Targets that the corpus cannot meet, such as a domain it lacks, are met as nearly as
    ``MAX_PASSES`` allow, and a warning says by how much they are missed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = list(targets)
    goal = np.array([targets[n] for n in names], float)
    goal /= goal.sum()
    model = spark.sparkContext.broadcast(fit_domains(labelled, names, text_col, domain_col))

    @F.arrow_udf(returnType="struct<tokens: bigint, domains: array<double>>")
    def judge(texts: pa.Array) -> pa.Array:
        domains = pa.FixedSizeListArray.from_arrays(pa.array(model.value.posteriors(texts).reshape(-1)), len(names)).cast(pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([pa.array(count_tokens(texts)), domains], ["tokens", "domains"])

    judged = docs.drop(into).withColumn(into, judge.asNondeterministic()(F.col(text_col)))
    small = stored(judged.select(f"{into}.*"))
    total = small.agg(F.sum("tokens")).first()[0] or 0
    rates = _fit_rates(small, goal, total, names) if total else None

    @F.arrow_udf(returnType="double")
    def rate(domains: pa.Array) -> pa.Array:
        p = domains.flatten().to_numpy().reshape(-1, len(names))
        return pa.array(rates.of(p)[0] if rates else np.ones(len(p)))

    mix = F.col(into)
    with_rate = judged.withColumn(into, F.struct(mix.tokens.alias("tokens"), mix.domains.alias("domains"), rate(mix.domains).alias("rate")))
    by_hash = F.pmod(F.xxhash64(F.lit("copies"), F.col(id_col), F.col(text_col)), F.lit(1 << 30)) / (1 << 30)
    draw = F.when(F.col(id_col).isNull(), F.rand(0)).otherwise(by_hash)
    return with_rate.withColumn(into, mix.withField("copies", F.floor(mix.rate + draw)))


def repeat_by_copies(mixed: DataFrame, into: str = "mix") -> DataFrame:
    """Each document as many times as its ``copies`` say, so none of those with 0; columns stay."""
    name = fresh_name(mixed, "copy")
    return mixed.withColumn(name, F.explode(F.array_repeat(F.lit(True), F.col(into).copies.cast("int")))).drop(name)


def _fit_rates(small: DataFrame, goal: np.ndarray, total: int, names: list[str]) -> Rates:
    k = len(goal)

    def sums(of) -> np.ndarray:
        """Sum over all documents of what ``of`` makes from (tokens, probabilities)."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                t, p = batch["tokens"].to_numpy(), batch["domains"].flatten().to_numpy().reshape(-1, k)
                values = of(t, p).reshape(-1)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["i", "value"])

        rows = small.mapInArrow(add, "i bigint, value double").groupBy("i").agg(F.sum("value").alias("value")).collect()
        return np.array([r.value for r in sorted(rows)])

    rates = Rates(sums(lambda t, p: (p * t[:, None]).T @ p).reshape(k, k) / total)
    for _ in range(MAX_PASSES):
        gap = sums(lambda t, p: np.stack([(p * (t * r)[:, None]).sum(axis=0) for r in rates.of(p)])).reshape(2, k) / total - goal
        if np.abs(gap[0]).max() <= TOLERANCE:
            break
        rates.gaps.append(gap[1])
    else:
        missed = ", ".join(f"{name} by {miss:+.4f}" for name, miss in zip(names, gap[0]) if abs(miss) > TOLERANCE)
        warnings.warn(f"the mix misses its targets after {MAX_PASSES} passes, as shares of all tokens: {missed}", stacklevel=3)
    return rates
