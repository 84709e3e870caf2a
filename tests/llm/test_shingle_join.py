"""The shingle join against comparison of all pairs, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sensorcast.llm import jobs, shingle_join
from tests.llm.brute import UPPER, VISIBLE


def plain(docs):
    """{(doc id, shingles, component)}"""
    sets = {}
    for i, text in docs:
        w = VISIBLE.findall((text or "").translate(UPPER))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    return {(i, len(s), group[i]) for i, s in sets.items()}


def made_up():
    r = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three", "é é é é é"]
    for n in (8, 11, 12, 20, 30, 45, 80, 150, 400, 2500):
        for _ in range(3):
            base = r.sample(words, n) if n < 3000 else r.choices(words, k=n)
            texts.append(" ".join(base))
            for edits in (1, 1, 2, max(1, n // 60), max(1, n // 45), max(1, n // 25)):
                copy = list(base)
                for _ in range(edits):
                    at = r.randrange(len(copy))
                    copy[at : at + r.choice([0, 1, 1])] = r.choice([[], ["new"], [r.choice(words)]])
                texts.append(" ".join(copy).replace("w1", r.choice(["w1", "W1"])))
    passage = " ".join(r.sample(words, 40))  # shared by documents that are otherwise different
    texts += [f"{passage} {' '.join(r.sample(words, k % 9))}" for k in range(60)]
    texts += r.choices(texts, k=40)
    return [(7 * i % 10_007, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("direct", [8, 0])
def test_components_are_those_of_all_pairs(spark, tmp_path, monkeypatch, direct):
    monkeypatch.setattr(shingle_join, "DIRECT_PAIRS", direct)  # 0: groups are linked through single members first
    monkeypatch.setattr(shingle_join, "MAX_TURNS", 2)
    monkeypatch.setattr(shingle_join, "BROADCAST_ROWS", 1000 * direct)
    docs = made_up()
    spark.createDataFrame([(i, "x", t) for i, t in docs], "doc_id bigint, digest string, text string").repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(x) for x in jobs.overlapping_documents(spark, str(tmp_path)).select("doc_id", "n_shingles", "component_id").collect()}
    assert got == plain(docs)


@pytest.mark.parametrize("percent", [60, 80, 90, 95])
def test_linked_sets_share_a_key(percent):
    r = np.random.default_rng(percent)
    for n in [*range(1, 60), 100, 333, 1000, 4000]:
        both = r.integers(0, 2**64, n, np.uint64)
        room = int(n * 100 / percent) - n  # shingles that only one of them may hold
        split = r.integers(0, room + 1)
        a, b = (np.sort(np.concatenate([both, r.integers(0, 2**64, k, np.uint64)])) for k in (split, room - split))
        row, key = shingle_join.segment_keys(np.concatenate([a, b]), np.array([len(a), len(b)]), percent)
        assert len(a) == len(b) == n or set(key[row == 0]) & set(key[row == 1]), (n, len(a), len(b))


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"a{i}" for i in range(50))
    rows = [(5, text), (5, "something else entirely"), (9, "something else entirely"), (None, text), (None, "nobody has this"), (7, None), (None, None), (8, text + " b")]
    got = shingle_join.overlapping_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(5, 48, 5), (5, 1, 5), (9, 1, 5), (None, 48, 5), (None, 1, None), (7, 0, 7), (None, 0, None), (8, 49, 5)], key=str)


def test_empty_table(spark):
    assert shingle_join.overlapping_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_near_copies_are_not_compared_pair_by_pair(spark, monkeypatch):
    compared, verified = [], shingle_join._verified

    def counting(near, sets, percent):
        compared.append(near.where("a.component <> b.component").count())
        return verified(near, sets, percent)

    monkeypatch.setattr(shingle_join, "_verified", counting)
    base = [f"a{i}" for i in range(400)]
    texts = [" ".join([*base[: 30 * k], f"new{k}", *base[30 * k :]]) for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    keys = {}
    for k, text in enumerate(texts):
        for key in set(shingle_join.segment_keys(*shingle_join.shingle_sets(pa.array([text], pa.large_string())))[1].tolist()):
            keys.setdefault(key, []).append(k)
    assert {r.component_id for r in shingle_join.overlapping_documents(docs).collect()} == {0}
    assert sum(compared) <= sum(len(v) for v in keys.values() if len(v) > 1)
