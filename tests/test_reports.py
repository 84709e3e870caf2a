"""Labels, receipts, quality scans and classifier metrics on small hand-made rows."""

import itertools
import random

import pytest

from sensorcast.operators import evaluation, labels, receipts

HIST = "sensor string, ts double, ethylene double"


def hist_frame(spark, rows):
    return spark.createDataFrame(rows, HIST)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([("s", 0.0, 9.0), ("s", 5.0, 0.01), ("s", 10.0, 0.02)], [(0.0, 0.01, 0), (5.0, 0.02, 1)]),
        ([("s", 0.0, 1.0), ("s", 4.75, 2.0), ("s", 5.25, 3.0)], []),
        ([("s", 0.0, 1.0), ("s", 5.0, 2.0), ("s", 5.0, 3.0)], [(0.0, 2.0, 1), (0.0, 3.0, 1)]),
        ([("s", 0.0, 1.0), ("s", 5.0, None)], [(0.0, None, 0)]),
        ([("s", 0.01, 1.0), ("s", 5.01, 2.0)], [(0.01, 2.0, 1)]),
        ([("s", 0.0, 1.0), ("t", 5.0, 2.0), ("s", None, 1.0)], []),
        ([("s", 0.0, 1.0), ("s", 5.0, float("nan"))], [(0.0, "nan", 1)]),
    ],
)
def test_horizon_labels(spark, rows, expected):
    got = sorted(
        (r.ts, "nan" if r.label != r.label else r.label, r.labelC)
        for r in labels.horizon_labels(hist_frame(spark, rows)).collect()
    )
    assert got == sorted(expected, key=lambda x: (x[0], str(x[1])))


def test_receipt_outcomes_and_report(spark):
    # Made-up delivery receipts and server replies.
    rows = [
        (1, 7, "s/1", 0, 1, "a", 50, 200, '{"failed":2,"success":48}'),
        (1, 7, "s/1", 0, 1, "a", 50, 200, '{"failed":2,"success":48}'),
        (2, 7, "s/1", 1, 1, "a", 50, 204, '{"failed":0,"success":50}'),
        (3, 7, "s/2", 0, 1, "a", 10, 400, ""),
        (4, 7, "s/3", 0, 1, "b", 5, 201, None),
        (5, 8, "s/4", 0, 1, "b", 3, None, "<html></html>"),
    ]
    df = spark.createDataFrame(
        [r + (None,) for r in rows],
        "receipt_id bigint, batch_id bigint, shard string, chunk int, attempt int, endpoint string, n_points int, status int, reply string, sent_at timestamp",
    )
    out = {r.receipt_id: (r.outcome, r.retryable) for r in receipts.classify_receipts(df).collect()}
    assert out == {1: ("success", False), 2: ("success", False), 3: ("bad_request", False), 4: ("unknown", False), 5: ("no_response", True)}
    rep = {r.batch_id: r for r in receipts.delivery_report(df).collect()}
    assert (rep[7].n_requests, rep[7].n_points, rep[7].failed, rep[7].success, rep[7].n_unparsed) == (4, 115, 2, 98, 2)
    assert (rep[8].failed, rep[8].success, rep[8].n_unparsed) == (0, 0, 1)


def test_pending_retries_picks_the_latest_attempt(spark):
    # Made-up delivery attempts.
    import datetime as dt

    t = dt.datetime(2026, 3, 2)
    rows = [
        (1, 1, "s/1", 0, 1, "a", 5, 500, None, t),
        (2, 1, "s/1", 0, 2, "a", 5, 503, None, t + dt.timedelta(seconds=1)),
        (3, 1, "s/2", 0, 1, "a", 5, 500, None, t),
        (4, 1, "s/2", 0, 2, "a", 5, 200, None, t + dt.timedelta(seconds=1)),
        (5, 1, "s/3", 0, 1, "a", 5, 408, None, t),
        (6, 1, "s/3", 0, 2, "a", 5, 400, None, t + dt.timedelta(seconds=1)),
        (7, 1, "s/4", 0, 1, "a", 5, None, None, t),
    ]
    df = spark.createDataFrame(
        rows,
        "receipt_id bigint, batch_id bigint, shard string, chunk int, attempt int, endpoint string, n_points int, status int, reply string, sent_at timestamp",
    )
    got = {(r.shard, r.attempt, r.status) for r in receipts.pending_retries(df).collect()}
    assert got == {("s/1", 2, 503), ("s/4", 1, None)}


def brute_gaps(rows, min_gap):
    out = set()
    for s, group in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        ts = sorted({r[1] for r in group if r[1] is not None})
        out |= {(s, a, b) for a, b in zip(ts, ts[1:]) if b - a > min_gap}
    return out


def brute_episodes(rows, thr=0.01):
    out = set()
    for s, group in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1] or 0)), key=lambda r: r[0]):
        per = {}
        for _, t, e in group:
            if t is None or e is None or e != e:
                continue
            per.setdefault(t, []).append(e)
        run = []
        for t in sorted(per):
            if any(e > thr for e in per[t]):
                run.append((t, max(per[t])))
            elif run:
                out.add((s, run[0][0], run[-1][0], len(run), max(p for _, p in run)))
                run = []
        if run:
            out.add((s, run[0][0], run[-1][0], len(run), max(p for _, p in run)))
    return out


def random_history(seed):
    rng = random.Random(seed)
    rows = []
    for s in ("a", "b"):
        t = rng.uniform(-3, 0)
        for _ in range(300):
            t += rng.choice([0.1, 0.1, 0.25, 1.5, 3.0])
            e = rng.choice([0.0, 0.005, 0.02, 0.5, None, float("nan")])
            rows.append((s, round(t, 2), e))
            if rng.random() < 0.05:
                rows.append((s, round(t, 2), rng.choice([0.0, 0.3])))
    rows.append(("a", None, 1.0))
    return rows


@pytest.mark.parametrize("blocks", [3, 4096])
def test_auc_matches_pair_counting(spark, blocks):
    rng = random.Random(5)
    rows = [("s", rng.choice([0.0, 0.1, 0.2, 0.5, 0.9, 1.0, rng.random()]), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "sensor string, probability double, labelC int").selectExpr(
        "*", "CAST(probability > 0.5 AS INT) AS predicted_class"
    )
    got = evaluation.classifier_metrics(df, blocks=blocks).first()
    pos = [p for _, p, y in rows if y == 1]
    neg = [p for _, p, y in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert got.auc == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    assert got.n == 300 and got.n_positive == len(pos)
