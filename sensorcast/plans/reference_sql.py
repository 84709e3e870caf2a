"""Reference SQL for the jobs whose results SQL can state, for checking them.

Each ``sql/<job>.sql`` computes, over tables registered as views under
their own names, what the job of the same name returns. The statements
are written independently of the Spark plans (plain joins and group-bys,
no shared code), so agreement is evidence that both are right.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every statement in the ``sql`` folder."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
