"""Repeated passages, against a search over all windows of words."""

import hashlib
import random
import re

import pytest

from flightdeck.llm import substring_dedup


def brute_force(rows, width):
    """What is left of each text, keyed by id; ids are unique here."""
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        drop = set()
        for n in range(len(words) - width + 1):
            window = tuple(words[n : n + width])
            if window in seen:
                drop.update(range(n, n + width))
            seen.add(window)
        found[doc_id] = (len(words), len(drop), " ".join(w for n, w in enumerate(words) if n not in drop))
    return found


def made_up_corpus(rnd):
    vocabulary = [f"w{n}" for n in range(400)]
    passages = [rnd.choices(vocabulary, k=rnd.randint(5, 60)) for _ in range(12)]
    rows = []
    for doc_id in rnd.sample(range(-50, 1000), 150):
        words = rnd.choices(vocabulary, k=rnd.randint(0, 60))
        for passage in rnd.choices(passages, k=rnd.randint(0, 3)):
            at = rnd.randint(0, len(words))
            words[at:at] = passage
        rows.append((doc_id, rnd.choice([" ", "\n", " \t\x0b "]).join(words)))
    rows += [(2001, None), (2002, ""), (2003, " \n "), (2004, "again " * 300), (2005, "again " * 30)]
    rows += [(2006, "tick tock " * 40), (2007, "Ünï cödé " * 25), (2008, " ".join(map(str, range(30_000))))]
    rows += [(2009, "x " + " ".join(map(str, range(100, 25_000))))]
    return rows


@pytest.mark.parametrize("width, tree_pieces", [(20, 50_000), (20, 3), (7, 50_000)])
def test_equals_a_search_over_all_windows(documents, monkeypatch, width, tree_pieces):
    monkeypatch.setattr(substring_dedup, "TREE_PIECES", tree_pieces)
    rows = made_up_corpus(random.Random(width))
    got = substring_dedup.without_repeats(documents(*rows).repartition(5), width).collect()
    want = brute_force(rows, width)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == want
    assert len(got) == len(rows) and sum(n for _, n, _ in want.values()) > 1000


def test_repeated_rows_and_null_ids(documents):
    passage = " ".join(f"p{n}" for n in range(25))
    rows = [(4, passage), (4, passage), (4, "x " + passage), (None, passage), (9, passage + " end")]
    got = substring_dedup.without_repeats(documents(*rows)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 25, 0), (4, 25, 25), (4, 25, 25), (4, 26, 25), (9, 26, 25)
    ]
    alone = substring_dedup.without_repeats(documents((4, passage), (4, passage))).collect()
    assert [r.n_removed for r in alone] == [0, 0]
    assert substring_dedup.without_repeats(documents()).collect() == []


def test_digest_of_a_text_without_words(spark, documents):
    kept = substring_dedup.without_repeats(documents((1, None))).selectExpr("sha2(text, 256)").first()[0]
    assert kept == hashlib.sha256(b"").hexdigest()
