"""Tokenizer alignment, against a walk over the bytes of each text."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import data_root
from pyspark.sql import functions as F

from flightdeck.llm import alignment


def brute_force(rows, path_a, path_b):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    symbols = alignment._bytes_of_symbols()
    found, holders = {}, Counter()
    for doc_id, text in rows:
        text = text or ""
        ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        first = [(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in ids]
        second = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            second.append((i, bytes([int(piece[1:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(s for _, s in side) != (" " + text).encode() for side in (first, second)):
            first = second = []
        owners = []
        for side in (first, second):
            owners.append([n for n, (_, s) in enumerate(side) for _ in s])
        links = sorted(set(zip(*owners)))
        groups, now = [], ([], [])
        for at, (x, y) in enumerate(zip(*owners)):
            last = at + 1 == len(owners[0])
            ends = [last or owner[at + 1] != owner[at] for owner in owners]
            now[0].extend([first[x][0]] * ends[0])
            now[1].extend([second[y][0]] * ends[1])
            if all(ends):
                groups.append("|".join(",".join(map(str, side)) for side in now))
                now = ([], [])
        pairs = [(first[x][0], second[y][0]) for x, y in links]
        holders.update(set(pairs))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found[doc_id] = [len(first), len(second), len(groups), len(links), pairs, digest]
    most = defaultdict(int)
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return {
        doc_id: (*own, None, sum(holders[p] == most[p[0]] for p in pairs), sum(holders[p] for p in pairs), digest)
        for doc_id, (*own, pairs, digest) in found.items()
    }


ODD = [
    None, "", " ", "  ", "a ", " a  b ", "a\n b", "\n\n x \t y", "<|endoftext|> <s> <unk>", "x\x1f y z", "x▁y z",
    "你好 世界 \U0001f600", "é ﬁ 　 \xa0x", "\x00 \x01", "don't  stop", "a,b.c " * 9, "word " * 60_000, "\r\n",
]


def test_equals_a_walk_over_the_bytes(spark, documents, tokenizer):
    path = os.path.join(data_root(), "sf0.001", "documents.parquet")
    given = [tuple(r) for r in spark.read.parquet(path).select("doc_id", "text").collect()]
    rows = [*given, *((-1 - n, text) for n, text in enumerate(ODD))]
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    got = alignment.tokenizer_links(documents(*rows).repartition(3), *paths).collect()
    mine = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got}
    want = {doc_id: (*own[:4], *own[5:]) for doc_id, own in brute_force(rows, *paths).items()}
    assert len(got) == len(rows) and mine == want
    assert mine[-1] == mine[-2] == (0, 0, 0, 0, 0, 0, "") and mine[-16][0] > 0


def test_repeated_and_missing_rows(documents, tokenizer):
    paths = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    got = alignment.tokenizer_links(documents((1, "one word"), (1, "one word"), (None, "one")), *paths)
    assert sorted((r.doc_id or 0, r.count_sum) for r in got.collect()) == [(0, 3), (1, 5), (1, 5)]
    assert alignment.tokenizer_links(documents(), *paths).collect() == []


def test_products_equal_dense_ones():
    random = np.random.default_rng(0)
    left, right = random.integers(0, 3, (7, 9)), random.integers(0, 2, (9, 5))

    def sparse(matrix):
        rows, columns = np.nonzero(matrix)
        return alignment.Csr(np.searchsorted(rows, np.arange(len(matrix) + 1)), columns, matrix[rows, columns])

    for product, width, want in (
        (sparse(left).times(sparse(right), 5), 5, left @ right),
        (sparse(left).transposed(9).times(sparse(left), 9), 9, left.T @ left),
    ):
        dense = np.zeros((len(product.starts) - 1, width), int)
        dense[product.rows(), product.columns] = product.values
        assert (dense == want).all()
    assert len(sparse(left * 0).times(sparse(right), 5).columns) == 0


@pytest.mark.parametrize("text", ["one two", "a,b.c d"])
def test_links_within_groups(documents, tokenizer, text):
    got = alignment.tokenizer_links(documents((1, text)), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    row = got.select("n_shared", "n_links", F.col("n_a") * F.col("n_b")).first()
    assert row[1] <= row[0] <= row[2]
