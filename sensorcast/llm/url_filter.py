"""URL filter: many wildcard rules matched at once by a bit-parallel automaton.

All rules are packed into one long bit mask over several 64-bit words. Each bit
is a position in a rule; reading one character of a URL moves every position of
every rule with a shift and two masks (Shift-And with self-loops for wildcards).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorcast.llm.words import pieces, raw_bytes
from sensorcast.session import ship_package


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


SITE_RULES = (
    SiteRule("com", "/", True),
    SiteRule("example.com", "/en/", False),
    SiteRule("www.example.com", "/en/", True),
    SiteRule("net", "/es/", False),
    SiteRule("net", "/fr/", False),
)
# URLs that no site rule covers are blocked if host and path match one of these.
BLOCKED_GLOBS = ("*spam**", "*casino**", "*-pills**", "*.xxx", "*.xxx/**")


class GlobSet:
    """Wildcard patterns over bytes: ``*`` is any run without a slash, ``**`` any run."""

    def __init__(self, globs: list[str]):
        steps = [self._steps(g.encode()) for g in globs]
        n_bits = sum(len(s) + 1 for s in steps)
        self.n_words = max(1, -(-n_bits // 64))
        enter = np.zeros((256, self.n_words * 64), bool)  # bits that a byte lets in from the bit before
        stay = np.zeros_like(enter)  # bits that a byte leaves on
        start = np.zeros(self.n_words * 64, bool)
        self.final = np.zeros(len(globs), np.int64)
        at = 0
        for k, literals in enumerate(steps):
            start[at] = True
            for i, (byte, loop) in enumerate([(None, self._lead(globs[k])), *literals]):
                if byte is not None:
                    enter[byte, at + i] = True
                if loop:
                    stay[:, at + i] = True
                    stay[ord("/"), at + i] = loop == 2
            at += len(literals) + 1
            self.final[k] = at - 1
        pack = lambda bits: np.packbits(bits, axis=-1, bitorder="little").view("<u8")
        self.enter, self.stay, self.start = pack(enter), pack(stay), pack(start)

    @staticmethod
    def _lead(glob: str) -> int:
        return min(2, len(glob) - len(glob.lstrip("*")))

    @staticmethod
    def _steps(glob: bytes) -> list[tuple[int, int]]:
        """Each literal byte with the wildcard after it: 0 none, 1 ``*``, 2 ``**``."""
        out: list[tuple[int, int]] = []
        for byte in glob:
            if byte != ord("*"):
                out.append((byte, 0))
            elif out:
                out[-1] = (out[-1][0], min(2, out[-1][1] + 1))
        return out

    def match(self, texts: pa.Array) -> np.ndarray:
        """Whether each text (row) matches each pattern (column) from end to end."""
        data, offsets = raw_bytes(texts)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")  # texts still being read come first
        begin, length = offsets[:-1][order], length[order]
        state = np.repeat(self.start[None, :], len(order), axis=0)
        for i in range(int(length.max(initial=0))):
            n = int(np.searchsorted(-length, -i))  # texts longer than i
            byte, now = data[begin[:n] + i], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.enter[byte] | now & self.stay[byte]
        hit = state[:, self.final // 64] >> (self.final % 64).astype(np.uint64) & np.uint64(1)
        out = np.empty(hit.shape, bool)
        out[order] = hit.astype(bool)
        return out


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(
    pages: DataFrame,
    url_col: str = "url",
    rules: tuple[SiteRule, ...] = SITE_RULES,
    blocked: tuple[str, ...] = BLOCKED_GLOBS,
    into: str = "judged",
) -> DataFrame:
    """Add a struct column ``into`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest site rule that fits decides (of equally long ones the first given),
    and ``rule`` names it. Without one, ``rule`` is null and the verdict is block if
    host and path match one of the ``blocked`` patterns, else allow. Null and
    malformed URLs have no host and are allowed. Other columns stay, except one
    already named ``into``; rows are judged one by one, without a shuffle.
    """
    ship_package(pages.sparkSession)
    globs = GlobSet([r.glob for r in rules] + list(blocked))
    ranked = sorted(range(len(rules)), key=lambda i: (-len(rules[i].name), i))

    @F.arrow_udf(returnType="int")
    def decide(canonical: pa.Array) -> pa.Array:
        """Number of the site rule; else -1 if a pattern blocks, -2 if not."""
        out = [np.zeros(0, np.int32)]
        for piece in pieces(canonical):
            hit = globs.match(piece)
            found = np.where(hit[:, len(rules) :].any(axis=1), -1, -2)
            for i in reversed(ranked):
                found[hit[:, i]] = i
            out.append(found.astype(np.int32))
        return pa.array(np.concatenate(out))

    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.struct(*(c for c in pages.columns if c != into)).alias("page"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("n", decide.asNondeterministic()(F.concat(F.lit("."), "host", "path")))
    names = F.array(*(F.lit(r.name) for r in rules)) if rules else F.array().cast("array<string>")
    allowed = F.array(*(F.lit(r.allow) for r in rules)) if rules else F.array().cast("array<boolean>")
    verdict = F.when(F.coalesce(F.get(allowed, F.col("n")), F.col("n") == -2), "allow").otherwise("block")
    return judged.select("page.*", F.struct("host", "path", F.get(names, F.col("n")).alias("rule"), verdict.alias("verdict")).alias(into))
