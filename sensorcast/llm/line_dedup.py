"""Line deduplication across documents, in DataFrame operations only.

Lines are exploded and hashed; documents are counted per hash; lines found in
enough documents stay only in the document with the smallest id; what stays is
put together again by position. Only hashes and positions are grouped and joined
by line, so a line that a third of all documents share is a skewed join of
narrow rows, which adaptive execution splits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.tables import fresh_name, stored

MIN_LENGTH = 10
MIN_DOCUMENTS = 2
_BLANK = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The text split at line feeds; null and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes lines equal: no ASCII white space at the ends, A-Z in lower case."""
    return F.btrim(F.translate(line, string.ascii_uppercase, string.ascii_lowercase), F.lit(_BLANK))


def mark_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    into: str = "dropped_lines",
) -> DataFrame:
    """Add the positions (from 0) of the lines to drop from each text, as an array without order.

    A line goes if its key has at least ``min_length`` characters and occurs in at
    least ``min_documents`` documents, unless this document has the smallest id of
    those. Documents are told apart by id: rows that repeat an id keep the same
    lines. A row whose id is null never counts as the smallest. Other columns stay,
    except one already named ``into``.
    """
    row = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.posexplode(lines_of(F.col(text_col))).alias("at", "line"))
    keys = row.select("id", "version", "at", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_length)
    # Two 64-bit hashes, the second seeded by the first: unequal lines do not meet by chance.
    lines = stored(keys.select("id", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = stored(
        lines.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("documents"), F.min("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    repeated = lines.join(shared, ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
    # The same row may stand in the table twice.
    drops = repeated.groupBy("id", "version").agg(F.collect_set("at").alias("drops"))
    docs = docs.drop(into)
    version, drops_name, id_name = (fresh_name(docs, x) for x in ("version", "drops", "line_id"))
    drops = drops.toDF(id_name, f"{version}_", drops_name)
    marked = docs.withColumn(version, F.xxhash64(text_col))
    return (
        marked.join(drops, (marked[id_col].eqNullSafe(drops[id_name])) & (marked[version] == drops[f"{version}_"]), "left")
        .withColumn(into, F.coalesce(drops_name, F.array().cast("array<int>")))
        .select(*docs.columns, into)
    )


def kept_text(text: Column, drops: Column) -> Column:
    """The lines that stay, joined by line feeds; empty if none stays."""
    lines = lines_of(text)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drops)
    return F.when(F.size(drops) == 0, F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their repeated lines taken out; columns and rows stay, null texts become empty."""
    name = fresh_name(docs, "dropped_lines")
    marked = mark_repeated_lines(docs, id_col, text_col, into=name)
    return marked.withColumn(text_col, kept_text(F.col(text_col), F.col(name))).drop(name)
