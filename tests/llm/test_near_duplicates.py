"""Near duplicates against all pairs compared one by one."""

from __future__ import annotations

import re

import pytest

from roadweave.llm import near_duplicates as N
from roadweave.llm.components import connected_components


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int]]:
    sets = {k: shingles(t) for k, t in texts.items()}
    linked = {
        a: [b for b in sets if b != a and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        for a in sets
        if sets[a]
    }
    out = {}
    for a in sorted(sets):
        if a in out:
            continue
        group, queue = {a}, [a]
        while queue:
            for b in linked.get(queue.pop(), ()):
                if b not in group:
                    group.add(b)
                    queue.append(b)
        out |= {b: (len(sets[b]), a, len(linked.get(b, ()))) for b in group}
    return out


@pytest.mark.parametrize("tile_rows", [4096, 3])
def test_groups_and_links_equal_those_of_all_pairs(corpus, texts, tile_rows):
    found = N.near_duplicates(corpus, tile_rows=tile_rows).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found} == brute_force(texts)
    assert len(found) == len(texts)


def test_odd_rows_and_empty_table(odd_rows, no_documents):
    rows = N.near_duplicates(odd_rows).collect()
    assert len(rows) == odd_rows.count()
    assert {(r["component_id"], r["n_links"]) for r in rows if r["doc_id"] == 1} == {(1, 1)}
    assert N.near_duplicates(no_documents).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(0, 60)]
    star = [(100, k) for k in range(101, 160)]
    found = connected_components(spark.createDataFrame(chain + star + [(None, 3), (200, 200)], "a long, b long"))
    assert {r["node"]: r["root"] for r in found.collect()} == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 160)}
