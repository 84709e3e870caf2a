"""Small helpers for operators that cut lineage or add columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorcast.session import ensure_checkpoint_dir, run_dir


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column has it (upper and lower case count as equal)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared checkpoint folder.

    Later steps read them again instead of repeating the work, also after
    executors are lost, and adaptive execution can split a hot key of the result.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The same rows, read again from a table in the shared folder.

    Unlike :func:`stored`, the result forgets how large Spark guessed it to be. Loops that join
    their own results need that: the guess multiplies with each join, without end.
    """
    path = run_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
