"""Islands of random graphs against the reach of every single vertex."""

import random

import pytest

from roadweave.operators import islands


def reach(start, links):
    seen, todo = {start}, [start]
    while todo:
        for w in links.get(todo.pop(), ()):
            if w not in seen:
                seen.add(w)
                todo.append(w)
    return seen


@pytest.mark.parametrize(("blocks", "one_task"), [(1, 100), (9, 100), (16, 2)])
def test_islands_equal_mutual_reach(spark, blocks, one_task):
    rnd = random.Random(blocks)
    n = 90
    pairs = [(rnd.randrange(n), rnd.randrange(n - 6)) for _ in range(110)] + [(4, 4), (5, 6), (5, 6)]
    pairs += [(k, k + 1) for k in range(30, 50)] + [(50, 30)]
    links = {}
    for a, b in pairs:
        links.setdefault(a, []).append(b)
    reached = {v: reach(v, links) for v in range(n)}
    wanted = {v: sorted(w for w in reached[v] if v in reached[w]) for v in range(n)}
    place = [(v, rnd.random() if v % 9 else None, rnd.random()) for v in range(n)]
    vertices = spark.createDataFrame(place, "id long, lon double, lat double")
    made = islands.islands(spark.createDataFrame(pairs, "tail long, head long"), vertices, blocks, one_task)
    assert {r["id"]: (r["island"], r["size"]) for r in made.collect()} == {v: (w[0], len(w)) for v, w in wanted.items()}
