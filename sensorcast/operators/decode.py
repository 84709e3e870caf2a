"""Decoding raw text into typed rows, with quarantine and strict modes.

Each decoder computes a status per record with built-in expressions, so a
single scan yields both the decoded rows and the rejects, and the strict
mode fails the job inside the plan (``raise_error``) instead of on the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, numeric_fields_pattern, strip_ws
from sensorcast.spec import READING_COLUMNS

N_READING_FIELDS = len(READING_COLUMNS)
_WS_EDGES = r"^\s+|\s+$"


def normalise_sensor(key: Column) -> Column:
    """Sensor id from a record key: surrounding white space removed, lower case."""
    return F.lower(F.regexp_replace(key, _WS_EDGES, ""))


def decodes(columns: tuple[str, ...] = READING_COLUMNS) -> Column:
    """True when a record's value decodes: one anchored pattern over the whole value."""
    return F.col("value").rlike(numeric_fields_pattern(len(columns)))


def _with_feed_status(records: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
    """Add ``reason`` (NULL when the value decodes) and ``bad_field`` to broker records.

    The per-field checks that find ``bad_field`` run only for records the
    whole-value pattern rejected.
    """
    n = len(columns)
    ok = decodes(columns)
    parts = F.split(F.col("value"), ",", -1)
    first_bad = F.coalesce(
        *[F.when(~strip_ws(F.get(parts, i)).rlike(NUMBER_PATTERN), F.lit(i + 1)) for i in range(n)]
    )
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(ok, F.lit(None).cast("string"))
        .when(F.size(parts) < n, F.lit("too_few_fields"))
        .otherwise(F.lit("not_a_number"))
    )
    staged = records.withColumn("reason", reason)
    bad_field = F.when(F.col("reason") == "not_a_number", first_bad)
    return staged.withColumn("bad_field", bad_field.cast("int"))


def _readings(decodable: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Typed readings from records already known to decode."""
    parts = F.split(F.col("value"), ",", len(columns) + 1)
    staged = decodable.withColumn("_parts", parts)
    return staged.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        normalise_sensor(F.col("key")).alias("sensor"),
        *[strip_ws(F.get(F.col("_parts"), i)).cast("double").alias(c) for i, c in enumerate(columns)],
    )


def decode_feed(records: DataFrame, on_error: str = "drop", columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
    """Broker records -> typed readings keyed by sensor.

    A value decodes when it splits on commas into at least 18 fields whose
    first 18, trimmed of spaces, tabs and CR, are numbers (``NaN``,
    ``Infinity`` and ``-Infinity`` included). Later fields are ignored.

    ``on_error="drop"`` leaves undecodable records out; ``"fail"`` makes the
    job fail on the first one, naming its topic, partition and offset.
    Works on batch and streaming frames alike.
    """
    if on_error == "fail":
        staged = _with_feed_status(records, columns)
        message = F.concat(
            F.lit("undecodable broker record: topic="),
            F.coalesce(F.col("topic"), F.lit("NULL")),
            F.lit(" partition="),
            F.coalesce(F.col("partition").cast("string"), F.lit("NULL")),
            F.lit(" offset="),
            F.coalesce(F.col("offset").cast("string"), F.lit("NULL")),
            F.lit(" reason="),
            F.col("reason"),
        )
        good = staged.filter(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    elif on_error == "drop":
        good = records.filter(decodes(columns))
    else:
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return _readings(good, columns)


def feed_rejects(records: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
    """The broker records that do not decode, with the first reason that applies.

    ``reason`` is ``null_value``, ``too_few_fields`` or ``not_a_number``;
    ``bad_field`` is the 1-based index of the first non-numeric field.
    Decoded plus rejected records are exactly the input.
    """
    rejected = records.filter(F.col("value").isNull() | ~decodes(columns))
    staged = _with_feed_status(rejected, columns)
    return staged.select("topic", "partition", "offset", "timestamp", "key", "value", "reason", "bad_field")


def split_feed(records: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Decoded readings and rejects of the same records (persist the input to scan once)."""
    return decode_feed(records, "drop", columns), feed_rejects(records, columns)


def decode_labelled(lines: DataFrame, n_features: int = 16) -> DataFrame:
    """Landing-folder lines ``ignored,label,f1..fn`` -> (label, features).

    After removing a trailing CR the line must split into exactly n + 2
    fields, all but the first numbers. Headers, empty lines and lines with
    another field count are skipped. ``line_no`` is kept where the lines have
    it; files read as text do not.
    """
    n = n_features + 2
    parts = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1)
    staged = lines.withColumn("_parts", parts)
    ok = F.size("_parts") == n
    for i in range(1, n):
        ok = ok & F.get(F.col("_parts"), i).rlike(NUMBER_PATTERN)
    return staged.filter(ok).select(
        *[c for c in ("file", "line_no", "modified_at") if c in lines.columns],
        F.get(F.col("_parts"), 1).cast("double").alias("label"),
        F.array(*[F.get(F.col("_parts"), i).cast("double") for i in range(2, n)]).alias("features"),
    )


def _with_metric_status(lines: DataFrame) -> DataFrame:
    trimmed = F.btrim(F.col("line"), F.lit(" \t"))
    staged = lines.withColumn("_tokens", F.split(trimmed, " ", -1)).withColumn("_trimmed", trimmed)
    tokens = F.col("_tokens")
    ts_text = F.get(tokens, 1)
    value_text = F.get(tokens, 2)
    # Everything after the third token; each tag in it is " K=V..." with a
    # non-empty key and value before any second '='. One anchored pattern
    # checks them all without leaving generated code. It has one way to match a
    # tag and never goes back, so long tags take time in proportion.
    tail = F.regexp_extract(F.col("_trimmed"), r"^[^ ]* [^ ]* [^ ]*((?s:.*))\z", 1)
    bad_tag = ~tail.rlike(r"^(?: [^= ]++=[^= ]++(?:=[^ ]*+)?)*+\z")
    ts_value = F.when(ts_text.rlike(INTEGER_PATTERN), ts_text.try_cast("bigint"))
    reason = (
        F.when(F.col("_trimmed") == "", F.lit("empty"))
        .when(F.size(tokens) < 3, F.lit("too_few_tokens"))
        .when(ts_value.isNull(), F.lit("bad_timestamp"))
        .when(~value_text.rlike(NUMBER_PATTERN), F.lit("bad_value"))
        .when(bad_tag, F.lit("bad_tag"))
    )
    return staged.withColumn("reason", reason).withColumn("_ts", ts_value)


def tag_entries(tag_tokens: Column) -> Column:
    """``K=V`` tokens -> a sorted tag map; the last of a repeated key wins.

    The value runs from the first to any second ``=`` (``NOTE=x=y`` gives
    ``x``).
    """
    entries = F.transform(
        tag_tokens,
        lambda t: F.struct(
            F.substring_index(t, "=", 1).alias("key"), F.get(F.split(t, "=", -1), 1).alias("value")
        ),
    )
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries) + 1), lambda x: x["key"] == e["key"]),
    )
    return F.map_from_entries(F.array_sort(last))


def decode_metric_lines(lines: DataFrame) -> DataFrame:
    """Text metric lines -> (line_id, metric, timestamp, value, tags).

    Lines are trimmed of spaces and tabs and split on single spaces: metric,
    epoch-ms timestamp (whole number), value (number, ``NaN`` and
    ``Infinity`` accepted), then ``K=V`` tags. Lines that fail any rule are
    left out; :func:`metric_line_rejects` reports them.
    """
    staged = _with_metric_status(lines).filter(F.col("reason").isNull())
    tokens = F.col("_tokens")
    return staged.select(
        "line_id",
        F.get(tokens, 0).alias("metric"),
        F.col("_ts").alias("timestamp"),
        F.get(tokens, 2).cast("double").alias("value"),
        tag_entries(F.slice(tokens, 4, F.greatest(F.size(tokens) - 3, F.lit(0)))).alias("tags"),
    )


def metric_line_rejects(lines: DataFrame) -> DataFrame:
    """Malformed metric lines with the first failing rule.

    Reasons, in order: ``empty``, ``too_few_tokens``, ``bad_timestamp``,
    ``bad_value``, ``bad_tag``. A ``put`` prefix is not stripped, doubled
    spaces make empty tokens and tabs do not separate.
    """
    return _with_metric_status(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "source", "line", "reason"
    )
