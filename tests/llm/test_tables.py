"""Operators that compare rows with each other, against brute force on small tables."""

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeloom.llm import components, decontamination, repeats, simhash, warc
from lakeloom.session import ship_package


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship_package(spark)


def _texts(seed, n=120):
    """Texts with copies, near copies, shared passages, and null and empty rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 6)))
    passage = " ".join(word() for _ in range(25))
    out = []
    for k in range(n):
        words = [word() for _ in range(rng.randint(0, 120))]
        if k % 7 == 0:
            words[3:3] = [passage]
        if k % 5 == 0 and out and out[-1]:
            words = out[-1].split(" ")
            if k % 10 == 0:
                words[len(words) // 2] = "changed"
        out.append(" ".join(words))
    return [*out, None, "", "a" * 300, "a" * 300, "b" + "a" * 200]


def test_near_duplicate_groups(spark):
    rows = [(n if n % 11 else None, t) for n, t in enumerate(_texts(1))]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = np.array([simhash.fingerprint(t, 3) for _, t in rows], "u8")
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 3)) for p in prints]
    first = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = sorted((str(i), int(p.view("i8")), str(first[g])) for (i, _), p, g in zip(rows, prints, group))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want


def test_close_fingerprints_always_meet():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2**63, 2000, dtype="u8")
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b), dtype="u8")
    keys = [{}, {}]
    for side, prints in zip(keys, (a, b)):
        for row, key in zip(*simhash.segment_keys(prints)):
            side.setdefault(row, set()).add(key)
    assert all(keys[0][n] & keys[1][n] for n in range(len(a)))


def test_components_of_chains_and_rings(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in got} == {(n, 0) for n in range(41)} | {(n, 100) for n in (100, 101, 102)}


@pytest.mark.parametrize("seed", [3, 4])
def test_repeats_are_removed_exactly(spark, seed):
    rows = [(None if n % 13 == 5 else n // 2 * 2, t) for n, t in enumerate(_texts(seed))]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    order, first = lambda i: repeats.NO_ID if i is None else i, {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, b in sorted(data, key=lambda r: order(r[0])):
        for k in range(len(b) - 49):
            first.setdefault(b[k:k + 50], order(i))
    want = []
    for i, b in data:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < order(i):
                gone[k:k + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(b, gone) if not g)
        want.append((str(i), len(b), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_leaks_with_other_numbers_and_names(spark):
    item = "A train leaves Berlin at 14:30 and travels 120 km towards Munich at 80 km per hour, how long is the trip?"
    other = item.replace("Berlin", "Paris").replace("14:30", "9:05").replace("120", "300")
    twice = "We know that Ann and Ann met when Ann saw that a friend of theirs had left."
    docs = [(1, f"noise before. {other} noise after"), (2, item.upper().lower()), (3, None), (4, "short"), (5, ""),
            (6, twice.replace("Ann", "Bea")), (7, twice.replace("Ann and Ann", "Bea and Cleo").replace("when Ann", "when Dora"))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("words", F.lit("extra"))
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, twice)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontamination.find_leaks(frame, bench).collect()}
    assert found[1, 1] is True and found[6, 4] is True and (7, 4) not in found
    kept = decontamination.without_leaks(frame, bench)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} >= {3, 4, 5, 7}
    assert decontamination.find_leaks(frame, bench.limit(0)).count() == 0


def test_leaks_of_short_and_dense_items(spark):
    capital, pays, why = "What is the capital of France?", "If Anna pays 5 dollars and Ben pays 7 dollars", "Why not?"
    dense = "Now add " + ", ".join(str(n) for n in range(30, 50))
    docs = [(1, f"Some quiz. {capital} Paris."), (2, capital.replace("France", "Norway")), (3, f"so {pays.lower()[:3]}{pays[3:]} each"),
            (4, pays.replace("Anna", "Carl").replace("7", "9")), (5, "That is why not all of them came."),
            (6, "He asked: why not? Nobody knew."), (7, f"Well. {dense} and more"), (8, "add " + ", ".join(map(str, range(60, 90))))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([(1, capital), (2, pays), (3, why), (4, dense)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.reparameterised for r in decontamination.find_leaks(frame, bench).collect()}
    assert found == {(1, 1): False, (2, 1): True, (3, 2): False, (4, 2): True, (6, 3): False, (7, 4): False}


def test_leaks_with_other_names_at_sentence_starts(spark):
    apples, cars = "Anna has 5 apples and eats 2.", "Dr. Lee sold 4 cars."
    long = "Peter walked to the market with his sister. Maria bought bread there and gave half of it to a poor man."
    docs = [(1, "Marcus has 9 apples and eats 3."), (2, "First line.\nDr. Kim sold 6 cars. Next."), (3, f"So. {apples} {cars}"),
            (4, long.replace("Peter", "John").replace("Maria", "Clara")), (5, "The man who sold 6 cars has apples and eats 3."),
            (6, "Today she has 9 apples and eats 3 of them every day")]
    bench = spark.createDataFrame([(1, apples), (2, cars), (3, long)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id): r.reparameterised for r in found} == {
        (1, 1): True, (2, 2): True, (3, 1): False, (3, 2): False, (4, 3): True}


def test_a_stock_phrase_is_no_leak(spark):
    phrase = "which of the following is the most likely cause of"
    item = f"A farmer sees that all leaves of his young apple trees turn yellow in June, {phrase} this change in colour?"
    docs = [(1, f"We asked {phrase} rain."), (2, f"{phrase} rain? " * 40), (3, f"Quiz: {item}"), (4, item[:90] + " and so on")]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {3, 4}


def test_leaks_with_contradictory_slots(spark):
    item = ("The old bridge over the river was built in 1999 and the new town hall next to it was also finished in "
            "1999 by the same group of workers who came from the north, so how old are both of them now?")
    docs = [(1, "2001".join(item.rsplit("1999", 1))), (2, item.replace("1999", "1980", 1).replace("1999", "1990"))]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1, 2} and all(r.reparameterised and r.n_windows > 1 for r in found)


def test_leaks_in_a_long_text_full_of_them(spark):
    item = "A train leaves Berlin at 14:30 and travels 120 km towards Munich at 80 km per hour, how long is the trip?"
    quiz = " ".join(item.replace("120", str(n)) for n in range(200, 8_200))
    found = decontamination.find_leaks(spark.createDataFrame([(1, quiz), (2, quiz[60:140])], "doc_id long, text string"),
                                       spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.reparameterised) for r in found] == [(1, 1, True)]


def test_one_of_each_with_shared_and_missing_ids(spark):
    a, b, c = ("the cat sat on the mat today", "seven ships sailed far beyond northern ice", "no bread was left at noon")
    docs = spark.createDataFrame([(1, a), (1, b), (1, b), (None, a), (None, c), (None, c), (2, a)], "doc_id long, text string")
    kept = [tuple(r) for r in simhash.one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c)], key=str)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\nx", "é" * 600), (2, None, "é" * 600), (3, "http://c", ""), (None, "http://d", "<p>\r\n\r\nWARC/1.1</p>")]
    frame = spark.createDataFrame(pages, "record_id long, target_uri string, payload string")
    warc.write_archives(warc.mark_revisits(frame), f"{tmp_path}/streams", "2026-01-01T00:00:00Z")
    index = warc.normalise(warc.archive_paths(spark, f"{tmp_path}/streams"), f"{tmp_path}/normal")
    got = {r.record_id: r for r in warc.read_records(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("response", None), None: ("response", None)}
    for i, _, payload in pages:
        r = got[str(i) if i else None]
        assert (r.payload_bytes, r.payload_digest) == (len(payload.encode()), hashlib.sha1(payload.encode()).hexdigest())
        assert r.record_type == "revisit" or bytes(r.payload) == payload.encode()


def test_archive_of_many_members_and_blocks(tmp_path):
    body = bytes(random.Random(5).randbytes(3 * warc.BLOCK))
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % (len(body) + 4) + b"\r\n\r\n" + body + warc.END
    path = tmp_path / "two.warc.gz"
    path.write_bytes(gzip.compress(record) + gzip.compress(record))
    sidecar = warc.normalise_archive(str(path), str(tmp_path))
    lines = [x.split("\t") for x in open(sidecar).read().splitlines()]
    members = [open(a, "rb").read()[int(o):int(o) + int(n)] for a, o, n, *_ in lines]
    assert [warc.read_record(m)[4:6] for m in members] == [(len(body), hashlib.sha1(body).hexdigest())] * 2


def test_pipeline_keeps_the_columns_and_packs_what_is_left(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns(
        {c: F.lit("extra") for c in ("key", "score", "rejected", "secret_spans", "leaked", "component_id", "row")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        assert kept.filter("score = 'extra' and secret_spans = 'extra' and leaked = 'extra'").count() == kept.count()
        assert stage(spark, docs.limit(0), odd).count() == 0, name
