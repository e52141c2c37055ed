import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnkit.llm.tree_bpe import encode_and_decode, encode_text, round_trip_digests
from churnkit.llm.vocab import byte_encoding, vocabulary_path, word_encoder

# Made-up fragments that put every kind of piece boundary next to a join.
FRAGMENTS = ["a", "the", " the", "'s", "'", "''", "ll", "re", " ", "  ", "\n", "\t", "12", "7", "!", "--", "é", "ß", "日本", "語", "😀", "é", " ", "aaaa", "İ"]
SPACES = [chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0x1C, 0x0B, 0x09)]


@pytest.fixture(scope="module")
def path():
    return vocabulary_path("byte_bpe_50k.json")


def library_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_joined_halves_equal_the_library(path):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(4000)]
    texts += [rng.choice(FRAGMENTS) * rng.randint(1, 300) for _ in range(200)]
    encoding = byte_encoding(path)
    for leaf in (3, 7, 50):
        got = [encode_text(encoding, t, leaf).tolist() for t in texts]
        wrong = [t for t, a, b in zip(texts, got, library_ids(path, texts)) if a != b]
        assert not wrong, wrong[:3]


def test_every_white_space_at_every_distance_from_a_cut(path):
    encoding = byte_encoding(path)
    texts = ["x" * at + f"{before}{space}{after}" + "yes" * 9 for at in range(12) for space in SPACES for before in (" yes ", "", " ") for after in ("a", " a", space + "!")]
    for leaf in (8, 13):
        wrong = [t for t, ids in zip(texts, library_ids(path, texts)) if encode_text(encoding, t, leaf).tolist() != ids]
        assert not wrong, wrong[:3]
    long = ["word " * 1999 + f" yes \u2003{c}" + "letters" * 3000 for c in "ab"] + ["a b" * 3000 + s * 20_000 + "end" for s in SPACES[:6]]
    assert [encode_text(encoding, t).tolist() for t in long] == library_ids(path, long)


def test_special_tokens_are_never_cut(path):
    text = "ab<|endoftext|>" * 9 + "<|endof"
    assert encode_text(byte_encoding(path), text, 4).tolist() == library_ids(path, [text])[0]


def test_odd_rows_round_trip(spark, path):
    texts = [None, "", " ", "a" * 50_000, "word " * 20_000, "word", "word"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in encode_and_decode(docs, path).collect()}
    assert [rows[i].decoded for i in range(7)] == [t or "" for t in texts]
    assert [rows[i].ids for i in range(7)] == library_ids(path, [t or "" for t in texts])
    assert round_trip_digests(docs.limit(0), path).collect() == []
    digests = round_trip_digests(docs, path).join(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("want")), "doc_id")
    assert digests.where("decoded_sha256 <> want").count() == 0


def test_word_vocabulary_equals_the_library():
    path = vocabulary_path("word_bpe_49k.json")
    rng = random.Random(6)
    texts = ["".join(rng.choices([*FRAGMENTS, "The", "É", "_", "²", "Σ", "<|endoftext|>"], k=rng.randint(0, 12))) for _ in range(3000)]
    encoder = word_encoder(path)
    assert [encoder.encode(t).tolist() for t in texts] == library_ids(path, texts)
