import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from roadweave.llm import packing, queries

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


def test_lengths_are_packed_whole_and_tight():
    rng = np.random.default_rng(1)
    for capacity, n in ((64, 5000), (512, 3000), (512, 30), (16, 0), (1, 5)):
        counts = np.bincount(np.minimum(capacity, 1 + rng.gamma(2, capacity / 8, n).astype(int)), minlength=capacity + 1)
        groups, packed = packing.pack_lengths(counts), np.zeros(capacity + 1, dtype=int)
        for lengths, times in groups:
            assert sum(lengths) <= capacity and times > 0
            np.add.at(packed, list(lengths), times)
        assert packed.tolist() == counts.tolist()
        tokens = int(counts @ np.arange(capacity + 1))
        assert sum(times for _, times in groups) <= -(-tokens // capacity) * 1.01 + 1


def test_the_program_covers_most_lengths():
    counts = np.zeros(101, dtype=np.int64)
    counts[[60, 40, 35, 25]] = 3000, 3000, 2000, 2600
    used = packing.fractional_configurations(counts)
    covered = np.zeros(101)
    for lengths, times in used.items():
        assert sum(lengths) <= 100
        np.add.at(covered, list(lengths), times)
    assert (covered <= counts + 1e-6).all() and covered.sum() > 0.95 * counts.sum()


def test_fast_ids_equal_the_tokenizers(tokenizer, texts):
    fast = packing.ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    rng = np.random.default_rng(3)
    parts = ["a", "the", " ", "  ", "\n", "é", "中", "😀", "12", "'s", "<|endoftext|>", "<|", "́", "_", "\0", "ing"]
    random_texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)]
    for text in [*random_texts, *[t for t in texts.values() if t], " " * 2_000_000]:
        assert fast.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_their_sequences(spark, corpus, texts, tokenizer):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILE)
    odd = corpus.withColumnsRenamed({"lang": "length", "source": "tokens"})
    odd = odd.union(odd.where("doc_id = 37"))
    pieces = packing.pack_documents(odd, path, capacity=256, end_id=7)
    sequences = {r["sequence_id"]: r["tokens"] for r in packing.packed_sequences(pieces).collect()}
    assert max(map(len, sequences.values())) <= 256
    assert len(sequences) <= -(-sum(map(len, sequences.values())) // 256) * 1.02 + 1
    found = defaultdict(list)
    for r in pieces.collect():
        assert sequences[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["tokens"]
        found[r["doc_id"]].append((r["piece"], r["start"], r["tokens"]))
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        parts = sorted(found[doc_id])
        if doc_id == 37:  # a repeated row is packed like any other
            assert parts[::2] == parts[1::2]
            parts = parts[::2]
        assert [p[0] for p in parts] == list(range(-(-len(ids) // 256)))
        assert [i for p in parts for i in p[2]] == ids
        assert [p[1] for p in parts] == [sum(len(q[2]) for q in parts[:k]) for k in range(len(parts))]
        assert all(len(p[2]) == 256 for p in parts[1:])
    assert packing.pack_documents(odd.limit(0), path).collect() == []


def test_query_digests(spark, tmp_path, tokenizer):
    rows = [(4, "some words here"), (9, None), (11, "word " * 3000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r["doc_id"], r["piece"]): r for r in queries.packed_documents(spark, str(tmp_path)).collect()}
    ids = {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4") for k, t in rows}
    first = len(ids[11]) - 2048
    expected = {(4, 0): ids[4], (9, 0): ids[9], (11, 0): ids[11][:first], (11, 1): ids[11][first:]}
    assert {k: (r["length"], r["ids_crc32"]) for k, r in got.items()} == {
        k: (len(v), zlib.crc32(v.tobytes())) for k, v in expected.items()
    }
    assert len({r["sequence_id"] for r in got.values()}) == 2
