import numpy as np
import pytest

from roadweave.llm import periodic_runs as p


def slow_runs(words):
    """Every maximal run, by trying all periods at all places."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_equal_brute_force(letters):
    rng = np.random.default_rng(letters)
    texts = [rng.integers(0, letters, rng.integers(0, 90)) for _ in range(400)]
    for k in range(0, 400, 3):  # blocks repeated with an unfinished last one
        block = rng.integers(0, letters + 1, rng.integers(1, 9))
        texts[k] = np.concatenate([texts[k][:20], np.resize(block, rng.integers(1, 99)), texts[k][20:]])
    for words, runs in zip(texts, p.find_runs(texts), strict=True):
        assert [tuple(r) for r in runs.tolist()] == slow_runs(words.tolist())


def test_long_texts_take_the_same_way(monkeypatch):
    rng = np.random.default_rng(5)
    texts = [np.concatenate([rng.integers(0, 50, 700), np.resize(rng.integers(0, 50, 37), 400)]) for _ in range(5)]
    usual = p.find_runs(texts)
    monkeypatch.setattr(p, "GRID_WORDS", 100)
    assert [r.tolist() for r in p.find_runs(texts)] == [r.tolist() for r in usual]
    assert all(len(r) for r in usual)


def test_extensions_equal_brute_force():
    rng = np.random.default_rng(6)
    text = np.append(np.concatenate([np.resize(rng.integers(0, 2, k), 300) for k in (1, 3, 7, 40, 300)]), 9)
    a = rng.integers(0, 1500, 3000)
    b = rng.integers(0, 1500, 3000)
    a, b = a[a != b], b[a != b]

    def slow(i, j):
        n = 0
        while text[i + n] == text[j + n]:
            n += 1
        return n

    ends = np.minimum(len(text) - a, len(text) - b)
    found = p.Grammar(text).extension(a, b)
    assert found.tolist() == [slow(i, j) for i, j in zip(a.tolist(), b.tolist(), strict=True)]
    assert (found < ends).all()


def test_marked_rows(spark):
    rows = [
        (1, "so x y x y x y x y x end", "old"),
        (2, None, "old"),
        (3, "", "old"),
        (4, " \t\n", "old"),
        (5, "no run here", "old"),
        (5, "a a a a a a", "old"),
        (None, "b  b\nb b b", "old"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in p.mark_runs(docs).collect()]
    assert got == [
        (1, [(1, 9, 2)], "so x y end"),
        (2, [], ""),
        (3, [], ""),
        (4, [], ""),
        (5, [], "no run here"),
        (5, [(0, 6, 1)], "a"),
        (None, [], "b b b b b"),
    ]
    assert p.mark_runs(docs.limit(0)).collect() == []
