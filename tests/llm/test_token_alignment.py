"""Token alignment against plain comparison of token ends, on small made-up texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorcast.llm import jobs, token_alignment
from tests.llm.brute import sha

TEXTS = [
    "The quick brown fox jumps over 12345 lazy dogs.",
    "Donaudampfschifffahrtsgesellschaft été 中文字 \U0001f600\U0001f600",
    None,
    "",
    " ",
    "  two  spaces\n\nand\tlines \r\n ",
    "a▁b",  # the piece vocabulary reads this mark as a space
    "<|endoftext|> </s> <s>",
    "ab" * 700 + "x" * 333,
    "The quick brown fox jumps over 12345 lazy dogs.",
    "\x00\x01 control",
]


def plain(texts, folder):
    """Rows as the job returns them, from sets of ends and all pairs in each group."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # The printable character that stands for each byte in the vocabulary file.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    assert set(byte_of) == set(ByteLevel.alphabet())

    def bytes_b(i):
        return bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()

    aligned = []
    for text in texts:
        a = one.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        parts_a, parts_b = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in a], [bytes_b(i) for i in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
            aligned.append([])
            continue
        ends_a, ends_b = np.cumsum([len(p) for p in parts_a]).tolist(), np.cumsum([len(p) for p in parts_b]).tolist()
        common = sorted(set(ends_a) & set(ends_b))
        aligned.append([([i for i, e in zip(a, ends_a) if lo < e <= hi], [i for i, e in zip(b, ends_b) if lo < e <= hi]) for lo, hi in zip([0, *common], common)])
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in aligned]
    count = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    out = []
    for k, (groups, own) in enumerate(zip(aligned, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        best = sum(count[p] == highest[p[0]] for p in own)
        out.append((k, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own), best, sum(count[p] for p in own), sha(written) if written else ""))
    return out


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_counts_and_groups_are_those_of_plain_comparison(spark, folder, tmp_path, monkeypatch):
    r = random.Random(3)
    words = [" ".join(r.choices(["mon", "maison", "Hausboot", "tree", "'s", "3.14", "...", "ü"], k=30)) for _ in range(40)]
    texts = TEXTS + words
    rows = [(k, "x", t) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, pairs string, text string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.aligned_tokens(spark, str(tmp_path))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(tuple(x) for x in got.select(columns).collect()) == plain(texts, folder)


def test_chunks_and_wide_groups_change_nothing(folder, monkeypatch):
    files = [open(os.path.join(folder, n), "rb").read() for n in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]
    tokenizers = token_alignment.Tokenizers.of(tuple(files))
    texts = [t or "" for t in TEXTS]
    whole = token_alignment.align_texts(tokenizers, texts)
    monkeypatch.setattr(token_alignment, "WIDE_GROUP", 1)
    again = token_alignment.align_texts(tokenizers, texts)
    assert whole.groups == again.groups == [g for t in texts for g in token_alignment.align_texts(tokenizers, [t]).groups]
    assert all((getattr(whole, c) == getattr(again, c)).all() for c in ("pairs", "text", "pair", "times"))


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_groups_end_at_all_common_ends(a, b):
    a, b = (np.array(sorted(x | {61}), np.int64) for x in (a, b))
    n_a, n_b = token_alignment.align_ends(a, b)
    common = sorted(set(a.tolist()) & set(b.tolist()))
    assert a[np.cumsum(n_a) - 1].tolist() == b[np.cumsum(n_b) - 1].tolist() == common
    assert n_a.sum() == len(a) and n_b.sum() == len(b)


def test_empty_table(spark, folder):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
