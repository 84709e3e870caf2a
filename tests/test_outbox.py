"""Deliveries that resume: what is sent again, and what is not."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorcast.plans import export
from sensorcast.streaming import outbox


class Endpoint:
    """Notes each request it gets; breaks off at one made-up request while its switch file exists."""

    def __init__(self, folder, bad_shard=""):
        self.folder, self.bad_shard = folder, bad_shard

    def __call__(self, endpoint, body, attempt):
        if os.path.exists(os.path.join(self.folder, "broken")) and self.bad_shard in body:
            raise OSError("made-up network failure")
        with open(os.path.join(self.folder, f"{os.getpid()}.jsonl"), "a", encoding="utf-8") as f:
            f.write(json.dumps([body, attempt]) + "\n")
        return outbox.unsteady_endpoint(endpoint, body, attempt)

    def sent(self):
        names = [n for n in os.listdir(self.folder) if n.endswith(".jsonl")]
        return Counter(tuple(json.loads(line)) for n in names for line in open(os.path.join(self.folder, n), encoding="utf-8"))


def expected(spark, root):
    """The report by the rules of the endpoint, from the points of each request."""
    out = set()
    for r in export.request_payloads(spark, root).collect():
        points = json.loads(r.body)
        points = points if isinstance(points, list) else [points]
        turned_away = r.n_points % 5
        bad = sum(not p["tags"] or p["value"] in ("NaN", "Infinity", "-Infinity") for p in points)
        delivered = turned_away < 4
        out.add((r.shard, r.chunk, r.n_points, min(turned_away + 1, 4), delivered, (len(points) - bad) * delivered, bad * delivered))
    return out


def test_every_request_is_answered_or_out_of_attempts(spark, sf0001, odd, scratch):
    for k, root in enumerate((sf0001, odd)):
        folder = os.path.join(scratch, f"outbox{k}")
        want = expected(spark, root)
        assert set(map(tuple, export.deliver_points(spark, root, folder).collect())) == want
        receipts = spark.read.parquet(folder + "/receipts").count()
        assert receipts == sum(r[3] for r in want)
        # A restart has nothing to send, and changes nothing.
        assert set(map(tuple, export.deliver_points(spark, root, folder).collect())) == want
        assert spark.read.parquet(folder + "/receipts").count() == receipts


def test_a_restart_sends_only_what_was_not_answered(spark, sf0001, scratch):
    requests = export.request_payloads(spark, sf0001).withColumn("endpoint", F.lit("e"))
    bad = requests.orderBy("shard").first().body
    endpoint, folder = Endpoint(scratch, bad), os.path.join(scratch, "outbox")
    open(os.path.join(scratch, "broken"), "w").close()
    send = lambda **more: outbox.send_open(spark, requests, folder, endpoint, backoff_s=0, per_task=2, **more)
    with pytest.raises(Exception):
        send()
    logged = spark.read.parquet(folder + "/receipts").select("shard", "chunk").distinct()
    answered = {r.body for r in requests.join(logged, ["shard", "chunk"], "left_semi").collect()}
    before = endpoint.sent()
    assert answered and bad not in answered
    os.remove(os.path.join(scratch, "broken"))
    send()
    again = endpoint.sent() - before
    assert not {body for body, _ in again} & answered
    assert set(map(tuple, outbox.answers(spark, folder).collect())) == expected(spark, sf0001)
    # A later run with more attempts delivers those that were left.
    send(max_attempts=5)
    assert outbox.answers(spark, folder).where("not delivered").count() == 0
