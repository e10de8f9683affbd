import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from flightdeck.llm import decontamination, language_id, near_dedup, quality, vector_search

LONG = "long text with words. " * 20_000


def made_up_words(seed, count, letters="aeiounrstl"):
    rnd = random.Random(seed)
    return ["".join(rnd.choices(letters, k=rnd.randint(4, 8))) for _ in range(count)]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_brute_force(documents, words):
    rnd, rows = random.Random(words), []
    for family in range(12):
        base = made_up_words(family, rnd.randint(1, 80))
        for _ in range(rnd.randint(1, 9)):
            copy = [w if rnd.random() > 0.02 else "changed" for w in base]
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    rows += [(900, rows[0][1].upper()), (901, None), (902, " \n"), (903, ""), (904, LONG), (905, LONG + "end")]
    sets = {}
    for i, text in rows:
        found = (text or "").lower().split()
        sets[i] = {tuple(found[n : n + words]) for n in range(max(len(found) - words + 1, 1))} if found else set()
    group = {i: i for i, _ in rows}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_dedup.near_duplicates(documents(*rows), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), group[i], group[i] == i) for i, _ in rows
    }


@pytest.mark.parametrize("block", [64, 512])
def test_edited_copies_of_one_original_are_one_group(documents, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rnd, original = random.Random(3), made_up_words(3, 100)
    rows = [(400, " ".join(original))]
    for n in [*range(400), *range(401, 800)]:
        changed = set(rnd.sample(range(100), 5))
        rows.append((n, " ".join(f"{w}{n}" if i in changed else w for i, w in enumerate(original))))
    got = near_dedup.near_duplicates(documents(*rows), words=2).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 800


def test_documents_outside_the_largest_group_find_each_other(documents, monkeypatch):
    """Pages of one template: some link to the large group, some only to one another, some to none."""
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rnd, template = random.Random(5), made_up_words(5, 120)
    rows, sets = [], {}
    for n in range(160):
        changed = set(rnd.sample(range(120), 2 if n < 80 else rnd.randint(4, 9)))
        words = [f"{w}{n}" if i in changed else w for i, w in enumerate(template)]
        rows.append((n * 7 % 160, " ".join(words)))
        sets[n * 7 % 160] = set(zip(words, words[1:]))
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) > 5
    got = near_dedup.near_duplicates(documents(*rows), words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == group


def test_near_duplicates_of_odd_rows(documents):
    same = "a b c d e f g"
    got = near_dedup.near_duplicates(documents((None, same), (4, same), (4, same), (2, same))).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [(2, 2, True), (4, 2, False), (4, 2, False)]
    assert [r.kept for r in got if r.doc_id is None] == [True]
    assert near_dedup.near_duplicates(documents()).collect() == []


def test_leaks_and_paraphrases(spark, documents):
    filler = made_up_words(1, 3000)
    items = [made_up_words(10 + n, 20 + 3 * n, "bcdfgaeo") for n in range(8)]
    text = lambda words: " ".join(words)
    paraphrase = [w for n, w in enumerate(items[3]) if n % 4 or n > 20]  # keeps three words in four, and the end
    unanswered = items[4][:22]
    rows = [
        (1, text(filler[:900] + items[0] + filler[900:])),
        (2, text(items[1]).upper()),
        (3, text(filler[:50] + paraphrase + filler[60:90])),
        (4, text(filler[:50] + unanswered + filler[60:90])),
        (5, text(filler)),
        (6, text(items[2][:6])),
        (7, None),
        (8, ""),
        (None, text(items[5])),
        (9, LONG + text(items[6])),
    ]
    table = [(n, text(words), "x") for n, words in enumerate(items)] + [(50, None, "x"), (51, "...", "x"), (None, "", "x")]
    benchmark = spark.createDataFrame(table, "item_id long, text string, doc_id string")
    got = decontamination.leaked_items(documents(*rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 0), (2, 1), (3, 3), (None, 5), (9, 6)}
    assert decontamination.leaked_items(documents(), benchmark).collect() == []
    assert decontamination.leaked_items(documents(*rows), benchmark.limit(0)).collect() == []


def test_a_copy_of_a_long_item_is_found(spark, documents):
    filler, item = made_up_words(1, 3000), made_up_words(2, 300, "bcdfgaeo")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = [(n, " ".join(filler[: 40 * n] + item + filler[40 * n :])) for n in range(5)]
    got = decontamination.leaked_items(documents(*rows, (9, " ".join(filler))), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.overlap) for r in got} == {(n, 1, 1.0) for n in range(5)}


def test_a_paraphrase_counts_beside_a_longer_quote_without_the_answer(spark, documents):
    item, other = made_up_words(2, 40, "bcdfgaeo"), made_up_words(3, 20)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other))], "item_id long, text string")
    text = " ".join(item[:30] + other * 15 + item[14:])
    got = decontamination.leaked_items(documents((1, text), (2, " ".join(item[:30]))), benchmark).collect()
    assert [(r.doc_id, r.overlap, r.answered) for r in got if r.item_id == 1] == [(1, 0.65, True)]


def leaks_of_synonyms(spark, documents):
    """Twelve topics whose words come in two sets that the corpus uses together."""
    rnd, frame = random.Random(8), made_up_words(8, 26, "bcdfgaeo")
    topics = [(made_up_words(100 + n, 14), made_up_words(200 + n, 14)) for n in range(12)]
    framed = lambda own: " ".join([*(w for pair in zip(frame, own) for w in pair), *frame[14:]])
    rows = []
    for n in range(240):
        first, second = topics[n % 12]
        words = [*rnd.sample(first + second, 24), *rnd.sample(frame, 12)] * 2
        rnd.shuffle(words)
        rows.append((n, " ".join(words)))
    rows += [(1000 + n, framed(second)) for n, (_, second) in enumerate(topics)]
    items = [(n, framed(first)) for n, (first, _) in enumerate(topics)]
    items += [(50 + n, " ".join(second[::-1] * 2)) for n, (_, second) in enumerate(topics)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.leaked_items(documents(*rows), benchmark).collect()}


def test_latent_space_finds_paraphrases_in_other_words(spark, documents, monkeypatch):
    want = {(1000 + n, n) for n in range(12)}
    found = leaks_of_synonyms(spark, documents)
    assert want <= found
    learned = decontamination._latent_space
    without = lambda *args: replace(space := learned(*args), basis=0 * space.basis)
    monkeypatch.setattr(decontamination, "_latent_space", without)
    assert not want & leaks_of_synonyms(spark, documents)


@pytest.mark.parametrize("block", [3, 256])
def test_leaks_equal_a_comparison_of_all_documents_with_all_items(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "ITEMS", block)
    rnd, items = random.Random(5), [made_up_words(30 + n, 12 + n, "bcdfgaeo") for n in range(16)]
    filler, rows = made_up_words(6, 400), []
    for n in range(120):
        kept = [w for w in items[n % 16] if rnd.random() < rnd.choice([0.5, 0.8, 1])]
        rows.append((n, " ".join(rnd.sample(filler, 30) + kept + rnd.sample(filler, 30))))
    want = set()
    for doc_id, text in rows:
        for item_id, item in enumerate(items):
            share = decontamination.common_subsequence(item, text.split()) / len(item)
            answered = decontamination.common_subsequence(item[-5:], text.split()) == 5
            if share >= 0.8 or share >= 0.6 and answered:
                want.add((doc_id, item_id))
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    got = decontamination.leaked_items(documents(*rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(want) > 30


def test_common_subsequence_equals_the_table_method():
    rnd = random.Random(2)
    for _ in range(200):
        a, b = ([rnd.randrange(6) for _ in range(rnd.randrange(12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table[-1, -1]


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, cell string")


def test_nearest_vectors(spark, monkeypatch):
    random_ = np.random.default_rng(1)
    data = random_.normal(size=(600, 8)).astype(np.float32)
    data[100:400] = data[100]  # half of the rows are one vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [0.0] * 8, "x"), (902, [float("nan")] * 8, "x"), (903, [1.0], "x"), (904, [None] * 8, "x")]
    monkeypatch.setattr(vector_search, "SHELF", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    table = vectors(spark, rows + odd)
    got = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 5).collect()
    exact = data.astype(float)
    for query in range(0, 600, 20):
        scores = np.einsum("ed,d->e", exact, exact[query])
        order = [i for i in np.lexsort((np.arange(600), -scores)).tolist() if i != query][:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert mine == [(n + 1, i, pytest.approx(scores[i], abs=1e-12)) for n, i in enumerate(order)]
    assert len(got) == 30 * 5
    assert vector_search.nearest_vectors(table.limit(0), table, 5).collect() == []


@pytest.mark.parametrize("spread", [0, 1])
def test_index_finds_nine_in_ten_while_it_visits_half(spark, spread):
    data = np.random.default_rng(4).normal(size=(12_000, 32)).astype(np.float32)
    data *= np.random.default_rng(5).lognormal(0, spread, (12_000, 1)).astype(np.float32)
    table = vectors(spark, [(i, v.tolist(), "x") for i, v in enumerate(data)])
    got = vector_search.nearest_vectors(table, table.where("vec_id % 400 = 0"), 20).collect()
    scores = data[::400].astype(float) @ data.T
    scores[np.arange(30), np.arange(0, 12_000, 400)] = -np.inf
    want = {(q * 400, i) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for i in row}
    assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_languages(spark, documents):
    letters = {"xa": "abcdefgh", "xb": "ghijklmno", "xc": "opqrstuv", "xd": "éèàuvwxy"}
    rows = [(" ".join(made_up_words(n, 30, own)), lang) for lang, own in letters.items() for n in range(20)]
    model = language_id.fit_languages(spark.createDataFrame([*rows, (None, "xa"), ("text", None)], "text string, lang string"))
    assert model.languages == sorted(letters)
    tests = [(n, " ".join(made_up_words(900, 12, own)).upper()) for n, own in enumerate(letters.values())]
    odd = [(10, None), (11, ""), (12, "12 % 7"), (13, "abcd " * 50_000), (14, "abc stu " * 9)]
    found = language_id.predict_language(model).alias("found")
    got = {r.doc_id: r for r in documents(*tests, *odd).select("doc_id", found).select("doc_id", "found.*").collect()}
    assert [got[n].lang_pred for n in range(4)] == sorted(letters)
    assert [got[n].lang_pred for n in (10, 11, 12, 13)] == ["und", "und", "und", "xa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = language_id.fit_languages(documents())
    assert empty.predict(["text"]).lang_pred.tolist() == ["und"]
    one = language_id.fit_languages(documents((1, "only english")))
    assert one.predict(["text", "1"]).lang_pred.tolist() == ["en", "und"]


def test_ten_languages_and_texts_without_letters(spark):
    letters = "abcdefghijklmnopqrstuvwxyzàéîöçñ"
    own = {f"x{n}": letters[3 * n : 3 * n + 5] for n in range(10)}
    rows = [(" ".join(made_up_words(n, 30, used)), lang) for lang, used in own.items() for n in range(15)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [" ".join(made_up_words(900, 20, used)) for used in own.values()]
    assert model.predict(texts).lang_pred.tolist() == list(own)
    assert model.predict(["½ ²", "① 12 _", "½ a"]).lang_pred.tolist()[:2] == ["und", "und"]


def test_many_languages_have_different_codewords():
    words = language_id._codewords(60)
    assert min((a != b).sum() for a, b in combinations(words, 2)) > words.shape[1] / 5


def test_quality_scores_held_out_documents(spark, documents):
    clean = [" ".join(made_up_words(n, 20 + n % 90)) for n in range(300)]
    noisy = [" ".join(w + "%%$" for w in made_up_words(n, 20 + n % 90)) for n in range(300)]
    rows = [(n, text) for n, text in enumerate(clean + noisy)]
    found = documents(*rows).select("doc_id", quality.document_statistics().alias("statistics"))
    labelled = found.where("doc_id % 3 > 0").selectExpr("statistics", "cast(doc_id < 300 as int) label")
    model = quality.fit_quality(labelled)
    scores = {r.doc_id: r.score for r in found.select("doc_id", quality.quality_score(model).alias("score")).collect()}
    assert all((scores[n] >= 0.3) == (n < 300) for n in range(0, 600, 3))
    odd = documents((1, None), (2, ""), (3, LONG)).select(quality.document_statistics().alias("statistics"))
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.quality_score(model)).collect())
    nothing = quality.fit_quality(labelled.limit(0))
    assert [r[0] for r in odd.select(quality.quality_score(nothing)).collect()] == [0.5] * 3


def test_grouped_vectors_need_few_visits(spark, monkeypatch):
    random_ = np.random.default_rng(6)
    centers = random_.normal(size=(40, 16))
    data = (centers[random_.integers(0, 40, 6000)] + random_.normal(size=(6000, 16)) / 5).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    shares, measure = [], vector_search.MultiIndex.share_to_visit
    monkeypatch.setattr(vector_search, "LEAST_VISITED", 0)
    monkeypatch.setattr(vector_search, "SHELF", 256)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 32)
    monkeypatch.setattr(
        vector_search.MultiIndex, "share_to_visit", lambda *args: shares.append(measure(*args)) or shares[-1]
    )
    table = vectors(spark, [(i, v.tolist(), "x") for i, v in enumerate(data)])
    got = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).collect()
    products = data[::20].astype(float) @ data.T.astype(float)
    products[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    exact = {(q * 20, int(i)) for q in range(300) for i in np.argsort(-products[q])[:20]}
    assert len(got) == 300 * 20 and shares[0] < 0.2
    assert len(exact & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(exact)


def test_isotonic_merges_neighbours_out_of_order():
    got = quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9, 0.8]), np.array([1, 1, 3, 1, 1]))
    assert got.tolist() == pytest.approx([0.1, 0.35, 0.35, 0.85, 0.85])
