import bisect
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnkit.llm.packing import pack, pack_documents, plan
from churnkit.llm.shared import new_folder
from churnkit.llm.token_store import compress, expand, read_tokens, token_digests, write_tokens
from churnkit.llm.vocab import vocabulary_path

TEXTS = [None, "", "one two three", "one two three", "It's 12 apples!", "word " * 900, "long text, with parts. " * 700]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(10 * i, t, "made up", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")


def check_packing(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def best_fit_decreasing(items, capacity):
    rooms = []
    sequences = 0
    for x in sorted(items, reverse=True):
        i = bisect.bisect_left(rooms, x)
        room = rooms.pop(i) if i < len(rooms) else capacity
        sequences += room == capacity
        if room > x:
            bisect.insort(rooms, room - x)
    return sequences


def test_plan_holds_every_item_and_stays_near_the_bound():
    rng = np.random.default_rng(3)
    histogram = {int(x): int(n) for x, n in zip(range(1, 101), rng.integers(1, 500, 100))}
    plans = plan(histogram, 100)
    packed = dict.fromkeys(histogram, 0)
    for lengths, counts, times in plans:
        assert times > 0 and lengths @ counts <= 100
        for x, n in zip(lengths.tolist(), counts.tolist()):
            packed[x] += n * times
    assert packed == histogram
    items = [x for x, n in histogram.items() for _ in range(n)]
    assert sum(t for _, _, t in plans) <= 1.01 * best_fit_decreasing(items, 100)
    assert plan({}, 100) == []


def test_pack_with_one_length_in_a_third_of_rows(spark):
    rows = [(i, 7 if i % 3 == 0 else 1 + i % 20, "x") for i in range(3000)] + [(5, 6, "x")] * 4
    packed = pack(spark.createDataFrame(rows, "k long, length long, offset string").drop("offset"), 20, ["k"]).collect()
    assert len(packed) == len(rows)
    assert check_packing(packed, 20) <= 1.02 * best_fit_decreasing([r[1] for r in rows], 20)
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, 21)], "k long, length long"), 20, ["k"])


def test_packed_documents_hold_the_library_ids(spark, docs):
    path = vocabulary_path("byte_bpe_50k.json")
    packed = pack_documents(docs, path, capacity=256).collect()
    check_packing(packed, 256)
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = sorted((r for r in packed if r.doc_id == 10 * i), key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 256)))
        at = 0
        for p in pieces:
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert pack_documents(docs.limit(0), path).collect() == []


def test_pieces_carry_their_ids(spark, docs):
    # Copies of a row and rows without an id keep ids of their own.
    rows = docs.unionByName(docs.where("doc_id > 40")).selectExpr("IF(doc_id = 60, NULL, doc_id) AS doc_id", "text")
    packed = pack_documents(rows, vocabulary_path("byte_bpe_50k.json"), capacity=256, keep_ids=True).collect()
    check_packing(packed, 256)
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, dtype="<u4").tobytes()) == r.ids_crc32 for r in packed)
    without = pack_documents(rows, vocabulary_path("byte_bpe_50k.json"), capacity=256).collect()
    place = lambda r: (r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32)
    assert sorted(map(place, packed)) == sorted(map(place, without))
    assert pack_documents(rows.limit(0), vocabulary_path("byte_bpe_50k.json"), keep_ids=True).collect() == []


@pytest.mark.parametrize("kind", ["random", "same", "periodic", "short", "empty"])
def test_grammar_round_trip_and_random_access(kind):
    rng = np.random.default_rng(4)
    ids = {
        "random": rng.zipf(1.3, 20_000) % 5000, "same": np.full(9999, 7), "periodic": np.tile([1, 2, 3, 1, 2], 3000),
        "short": np.array([5]), "empty": np.zeros(0, int),
    }[kind].astype(np.uint32)
    base, rules, symbols, expansions = compress(ids, least=4)
    assert np.array_equal(expand(base, rules, expansions, symbols), ids)
    if kind in ("same", "periodic"):
        assert len(symbols) + 2 * len(rules) < len(ids) / 20
    for start, stop in ((0, 1), (17, 18), (100, 4097), (len(ids) - 1, len(ids))):
        if 0 <= start and stop <= len(ids):
            assert np.array_equal(expand(base, rules, expansions, symbols, start, stop), ids[start:stop])


def test_pairs_at_the_least_count_become_rules():
    # Of 4,000 ids, one pair occurs 40 times and all others once.
    ids = np.arange(10, 4010)
    ids[::100], ids[1::100] = 1, 2
    base, rules, symbols, expansions = compress(ids.astype(np.uint32), least=32)
    assert rules.tolist() == [[1, 2]] and len(symbols) == 3960
    assert np.array_equal(expand(base, rules, expansions, symbols), ids)
    assert len(compress(ids.astype(np.uint32), least=41)[1]) == 0


def test_token_file_round_trip(spark, docs):
    path = vocabulary_path("word_bpe_49k.json")
    folder = new_folder(spark, "tokens")
    write_tokens(docs, folder, path, shard_tokens=1000, least=4)
    rows = {r.doc_id: r for r in read_tokens(spark, folder).collect()}
    digests = {r.doc_id: r for r in token_digests(read_tokens(spark, folder)).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (rows[10 * i].start, bytes(rows[10 * i].ids)) == (start, ids.tobytes())
        assert tuple(digests[10 * i])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = new_folder(spark, "tokens")
    write_tokens(docs.limit(0), empty, path)
    assert read_tokens(spark, empty).collect() == []
