"""The filter audit against running the filters one after another, on small made-up rows."""

import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from sensorcast.llm import filter_audit, jobs

CHECKS = ("short", "repetitive", "shouting", "symbols", "copy")


def plain_failures(docs):
    """{doc id: set of letters}"""
    out = {}
    for i, _, text in docs:
        text = text or ""
        for c in "\t\n\x0b\x0c\r":
            text = text.replace(c, " ")
        words = [w for w in text.split(" ") if w]
        fails = {"A"} if len(words) < 100 else set()
        fails |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else set()
        fails |= {"D"} if any(c in "#$%&*|" for c in text) else set()
        own = next(t for j, _, t in docs if j == i) or ""
        fails |= {"E"} if any((t or "") == own and j < i for j, _, t in docs) else set()
        out[i] = fails
    return out


def plain_audit(docs, labels):
    fails, rows = plain_failures(docs), set()
    for part in {lang or "" for _, lang, _ in docs}:
        ids = [i for i, lang, _ in docs if (lang or "") == part]
        removals = {f: 0 for f in "ABCDE"}
        steps = []
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in fails[i]]
                before = len([i for i in ids if f in fails[i]]) - len(gone)
                left = [i for i in left if f not in fails[i]]
                removals[f] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                steps.append((part, "".join(order), step, f, len(left), len(gone), before, sum(fails[i] == {f} for i in ids), *lost))
        rows |= {(*s, removals[s[3]]) for s in steps}
    return rows


def made_up(n=160):
    r = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t ", "é" * 30, "A" * 50, "x " * 200 + "|"]
    for _ in range(n):
        text = " ".join(r.sample(words, r.choice([20, 99, 100, 130]))) if r.random() < 0.7 else " ".join(r.choices(words[:60], k=120))
        text = text.upper() if r.random() < 0.2 else text
        texts.append(text + r.choice(["", "", " #", "\n$"]))
    texts += r.choices(texts, k=60)
    return [(i * 3, r.choice(["en", "de", None, ""]), t) for i, t in enumerate(texts)]


def test_every_step_of_every_order_is_as_if_the_filters_ran(spark, tmp_path):
    docs = made_up()
    labels = {i: (random.Random(i).choice([0, 1, None]), random.Random(-i).choice([0, 1])) for i, _, _ in docs[::2]}
    spark.createDataFrame(docs, "doc_id bigint, lang string, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = jobs.filter_interactions(spark, str(tmp_path))
    columns = ["part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = [tuple(r) for r in got.select(columns).collect()]
    want = plain_audit(docs, labels)
    assert len(rows) == len(want) == 3 * 120 * 5
    assert set(rows) == want


def test_long_texts_count_words_alike(monkeypatch):
    text = b" one two\ttwo \x0b three\n"
    whole = filter_audit.word_numbers(text)
    monkeypatch.setattr(filter_audit, "LONG_TEXT", 3)
    assert filter_audit.word_numbers(text) == whole == (4, 3)


def test_repeated_ids_missing_ids_and_clashing_columns(spark):
    rows = [(1, "same", 1), (1, "same", 2), (None, "same", 3), (2, "same", 4), (None, "other", 5), (3, "other", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest int").withColumn("first", F.lit("x"))
    found = filter_audit.failed_checks(docs, into="failed")
    assert found.columns == ["doc_id", "digest", "first", "failed"]
    assert {r["digest"] for r in found.where("failed.copy").collect()} == {4}


def test_empty_table_and_too_many_filters(spark):
    docs = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    checked = filter_audit.failed_checks(docs)
    assert filter_audit.audit_filters(checked, {c: F.col("failed")[c] for c in CHECKS}, F.col("lang")).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(checked, {str(i): F.lit(True) for i in range(9)}, F.col("lang"))
