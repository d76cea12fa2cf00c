"""Removal of repeated passages against a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadweave.llm import repeated_text


def brute_force(texts: dict, length: int) -> dict:
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(d[i : i + length] for d in data.values() for i in range(len(d) - length + 1))
    out = {}
    for k, d in data.items():
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[k] = (len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("length", [200, 61])
def test_cuts_equal_those_found_by_counting(spark, corpus, texts, length):
    rows = repeated_text.remove_repeated_text(corpus, length=length).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == brute_force(texts, length)


def test_passages_of_every_length_around_the_limit(spark, prose, monkeypatch):
    monkeypatch.setattr(repeated_text, "SORTED_AT_ONCE", 500)
    rng, texts = random.Random(3), {}
    for k in range(60):
        passage = prose(7 + k % 7, 60)[: rng.randint(190, 230)]
        texts[k] = prose(100 + k, rng.randint(0, 60)) + passage + prose(300 + k, rng.randint(0, 60)) + passage * (k % 9 == 0)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repeated_text.remove_repeated_text(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == brute_force(texts, 200)


def test_a_passage_in_most_texts_is_not_sorted_in_one_task(spark, prose, monkeypatch):
    monkeypatch.setattr(repeated_text, "SORTED_AT_ONCE", 3000)
    footer = prose(1, 80)
    texts = {k: prose(100 + k, 30) + (footer if k % 4 else "") + prose(500 + k % 90, 45) for k in range(120)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    few, common = repeated_text.repeated_runs(docs.selectExpr("text", "xxhash64(text) as body"), 200)
    suffixes = few.groupBy("anchor").agg(F.sum(F.length("run") - 199).alias("n"))
    assert common.count() > 90 and all(r["n"] <= 3000 for r in suffixes.collect())
    rows = repeated_text.remove_repeated_text(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == brute_force(texts, 200)


def test_sorting_finds_exactly_the_suffixes_with_a_twin():
    rng = np.random.default_rng(1)
    for length in (40, 43, 200):
        block = rng.integers(97, 99, 300, dtype=np.uint8)
        pool = np.concatenate([block, rng.integers(97, 99, 50, dtype=np.uint8), block, block[:250], np.full(400, 120, np.uint8)])
        starts = np.arange(len(pool) - length + 1)
        strings = [pool[s : s + length].tobytes() for s in starts]
        seen = Counter(strings)
        assert repeated_text.repeated_suffixes(pool, starts, length).tolist() == [seen[s] > 1 for s in strings]


def test_odd_rows_and_empty_table(odd_rows, no_documents):
    assert len(repeated_text.remove_repeated_text(odd_rows).collect()) == odd_rows.count()
    assert repeated_text.remove_repeated_text(no_documents).collect() == []
