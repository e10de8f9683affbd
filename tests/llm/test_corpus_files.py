import gzip
import random
import struct
import zlib
from collections import defaultdict

import pytest

from flightdeck.llm import packing, sharding, token_files, token_totals, warc
from flightdeck.llm.tokens import TokenEncoder

ODD = [(5, "one two, three.\nFour  five"), (3, None), (9, ""), (None, "no id"), (3, "again again"), (3, "again again")]
LONG = "word and word. " * 20_000


def test_encoder_equals_a_call_on_the_whole_text(tokenizer):
    import pyarrow as pa
    from hypothesis import given, settings
    from hypothesis import strategies as st

    parts = st.sampled_from([" ", "\n", "\t", "a", "Bc", ".", ",", "'s", "É", "́", "\xa0", "\x1c", "7", "<|endoftext|>", "\x1f"])
    encoders = [TokenEncoder(tokenizer(name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.one_of(parts, st.text(max_size=3)), max_size=12).map("".join))
    def check(text):
        for encoder in encoders:
            ids = encoder._tokenizer.encode(text, add_special_tokens=False).ids
            assert encoder.encode(pa.array([text, None])) == [struct.pack(f"<{len(ids)}I", *ids), b""]

    check()


def test_shards_are_contiguous_and_even(documents):
    rows = [(i, "x" * (i * 7 % 50)) for i in range(300)]
    got = sorted(sharding.balanced_shards(documents(*rows), 4).collect())
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in got:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
        assert (row.size, row.text_crc32) == (row.doc_id * 7 % 50 + 1, zlib.crc32(b"x" * (row.doc_id * 7 % 50)))
    assert [row.shard for row in got] == sorted(row.shard for row in got)
    assert all(abs(size - sum(sizes.values()) / 4) <= 50 for size in sizes.values())
    assert all(own == list(range(len(own))) for own in slots.values())


def test_shards_of_odd_rows(documents):
    got = sharding.balanced_shards(documents(*ODD), 2).collect()
    assert sorted(r.size for r in got) == sorted(len((t or "").encode()) + 1 for _, t in ODD)
    assert sorted((r.shard, r.slot) for r in got) == [(s, n) for s in (0, 1) for n in range(sum(r.shard == s for r in got))]
    assert sharding.balanced_shards(documents(), 2).collect() == []


def test_token_files_round_trip(documents, tokenizer, tmp_path):
    rows = [*ODD, (7, LONG)]
    path = tokenizer("byte_bpe_50k.json")
    encode = lambda text: TokenEncoder.shared(path)._tokenizer.encode(text or "", add_special_tokens=False).ids
    files = token_files.write_token_files(documents(*rows), path, f"file:{tmp_path}/out")
    got = token_files.read_token_files(files).orderBy("start").collect()
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*encode(text), 0]
        want.append((doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got] == want
    some = token_files.read_token_files(files, [7, 9]).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {w[0]: w[3] for w in want if w[0] in (7, 9)}
    empty = token_files.write_token_files(documents(), path, f"file:{tmp_path}/none")
    assert token_files.read_token_files(empty).collect() == []


def test_token_files_are_plain_zstandard_and_notice_damage(tmp_path):
    import io

    import zstandard

    path = f"{tmp_path}/a.zst"
    token_files._write_file(path, iter([(1, b"abcd" * 9), (2, b""), (3, b"wxyz")]))
    data = open(path, "rb").read()
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True)
    assert reader.read() == b"abcd" * 9 + b"wxyz"
    place = data.index(b"wxyz")
    open(path, "wb").write(data[:place] + b"wxyy" + data[place + 4 :])
    with pytest.raises(ValueError, match="checksum"):
        list(token_files._read_file(path, None))


def test_token_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean"
    totals = lambda n: {tuple(r)[:3]: tuple(r)[3:] for r in token_totals.totals(spark, str(tmp_path), n).collect()}
    commit = lambda n, *rows: token_totals.commit_batch(spark.createDataFrame(list(rows), schema), str(tmp_path), n)
    first = [(1, "a", "en", "v1", 10, False), (2, "a", None, "v1", 5, False), (2, "a", None, "v1", 5, False), (None, "a", "en", "v1", 1, False)]
    assert commit(0, *first) and not commit(0, *first)
    assert totals(1) == {("a", "en", "v1"): (2, 11), ("a", None, "v1"): (1, 5)}
    assert commit(1, (1, "b", "en", "v1", 12, False), (2, None, None, "v1", None, True), (8, "a", "en", "v1", 3, True))
    assert totals(2) == {("a", "en", "v1"): (1, 1), ("b", "en", "v1"): (1, 12)}
    assert commit(2, (1, "b", "en", "v1", 12, False), (1, "b", "en", "v2", 7, False))
    assert totals(3) == {("a", "en", "v1"): (1, 1), ("b", "en", "v1"): (1, 12), ("b", "en", "v2"): (1, 7)}


def test_batches_of_token_changes_must_come_in_order(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean"
    commit = lambda n, tokens: token_totals.commit_batch(
        spark.createDataFrame([(1, "a", "en", "v", tokens, False)], schema), str(tmp_path), n
    )
    commit(0, 10)
    with pytest.raises(ValueError, match="batch 2 must wait"):
        commit(2, 30)
    assert commit(1, 20) and commit(2, 30) and not commit(1, 20)
    assert [tuple(r)[3:] for r in token_totals.totals(spark, str(tmp_path), 3).collect()] == [(1, 30)]


def test_random_batches_of_token_changes_equal_a_recount(spark, tmp_path):
    rnd, held, folder = random.Random(4), {}, str(tmp_path)
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean, bucket string"
    for batch in range(6):
        changes = []
        for doc_id in rnd.sample(range(40), rnd.choice([0, 3, 25])):
            change = (rnd.choice(["a", "b", None]), rnd.choice(["en", None]), rnd.choice(["v1", "v2"]), rnd.randrange(99))
            deleted = rnd.random() < 0.4
            changes.append((doc_id, *change, deleted, "x"))
            held.pop((doc_id, change[2]), None)
            if not deleted:
                held[doc_id, change[2]] = change
        token_totals.commit_batch(spark.createDataFrame(changes, schema), folder, batch)
    want = defaultdict(lambda: (0, 0))
    for source, lang, version, tokens in held.values():
        documents, total = want[source, lang, version]
        want[source, lang, version] = documents + 1, total + tokens
    assert {tuple(r)[:3]: tuple(r)[3:] for r in token_totals.totals(spark, folder, 6).collect()} == want


def test_a_small_batch_reads_few_buckets(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean"
    many = spark.createDataFrame([(n, "a", "en", "v", 1, False) for n in range(2000)], schema)
    token_totals.commit_batch(many, str(tmp_path), 0)
    buckets = sorted(tmp_path.glob("entries/batch=0/bucket=*"))
    own = spark.createDataFrame([(7, "a", "en", "v", 5, False)], schema)
    touched = own.select(token_totals._bucket()).first()[0]
    for bucket in buckets:  # what the batch does not touch may even be damaged
        if bucket.name != f"bucket={touched}":
            for file in bucket.glob("*.parquet"):
                file.write_bytes(b"damaged for this test")
                file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert len(buckets) == token_totals.BUCKETS and token_totals.commit_batch(own, str(tmp_path), 1)
    assert [tuple(r)[3:] for r in token_totals.totals(spark, str(tmp_path), 2).collect()] == [(2000, 2004)]


def test_token_totals_of_no_rows(spark, tmp_path):
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long, deleted boolean"
    assert token_totals.commit_batch(spark.createDataFrame([], schema), str(tmp_path), 0)
    assert token_totals.totals(spark, str(tmp_path), 1).collect() == []


def test_token_counts(documents, tokenizer):
    got = token_totals.count_tokens(documents((1, "a b"), (2, None)), tokenizer("byte_bpe_50k.json"), "v").collect()
    assert sorted((r.doc_id, r.source, r.tokenizer, r.tokens) for r in got) == [(1, "web", "v", 2), (2, "web", "v", 0)]


def test_archives_read_back(spark, tmp_path):
    same = "<p>" + "é" * 60
    pages = [(4, "http://a/\r\nX: y", same), (2, None, same), (3, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", LONG)]
    df = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, digest string")
    archives = warc.write_archives(df, f"file:{tmp_path}/out")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(archives).collect()}
    response = lambda html: (len((html or "").encode()), "response", None)
    assert got == {i: response(html) for i, _, html in pages} | {4: (len(same.encode()), "revisit", 2)}
    # Every way of splitting the files finds each record once.
    for split in (50, 333):
        rows = warc.read_archives(archives, split).collect()
        assert sorted(r.record_id for r in rows) == [f"urn:page:{i}" for i in (2, 3, 4, 6, 7, 8)]
    empty = warc.write_archives(df.limit(0), f"file:{tmp_path}/none")
    assert warc.read_archives(empty).collect() == []


def test_archive_reader_passes_over_what_is_no_record(tmp_path):
    record = warc._record(1, "u", "body", "00", None, "2020-01-01T00:00:00Z")
    other = gzip.compress(b"no archive")
    path = f"{tmp_path}/mixed.gz"
    open(path, "wb").write(b"\x1f\x8b\x08junk" + record + other + b"\x00\x1f\x8b" + record)
    first, second = warc._records(path, 0, 10_000)
    assert (first[1], second[1]) == (7, 7 + len(record) + len(other) + 3)
    assert first[2:] == second[2:] and first[-1] == b"body"


def brute_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_best_fit_one_by_one(seed):
    import random

    rnd = random.Random(seed)
    lengths = [min(100, int(rnd.expovariate(1 / 25)) + 1) for _ in range(400)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = sorted(map(tuple, packing.plan_packing(counts, 100)))
    used = defaultdict(list)
    for length, count in counts.items():
        own = [row for row in plan if row[0] == length]
        for n in range(count):
            _, nth, each, sequence, offset = [row for row in own if row[1] <= n][-1]
            used[sequence + (n - nth) // each].append((offset + (n - nth) % each * length, length))
    for pieces in used.values():
        ends = [0, *(a + b for a, b in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1]
    assert sorted(100 - sum(b for _, b in p) for p in used.values()) == brute_best_fit(lengths, 100)


def test_packed_documents_keep_every_token(documents, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    rows = [*ODD, (7, LONG)]
    got = packing.pack_documents(documents(*rows), path, 64, 1).collect()
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert (len(r.ids), zlib.crc32(r.ids)) == (4 * r.length, r.ids_crc32)
    for pieces in sequences.values():
        pieces.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:])) and sum(n for _, n in pieces) <= 64
    long = b"".join(bytes(r.ids) for r in sorted(got, key=lambda r: r.piece) if r.doc_id == 7)
    ids = TokenEncoder.shared(path)._tokenizer.encode(LONG, add_special_tokens=False).ids
    assert long == struct.pack(f"<{len(ids) + 1}I", *ids, 1)
    assert packing.pack_documents(documents(), path).collect() == []
