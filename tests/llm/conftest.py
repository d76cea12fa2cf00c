"""Small corpora for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_prose(seed: int, words: int) -> str:
    """Invented English-like prose."""
    rng = random.Random(seed)
    parts = "the of and to in is that for on with th er in on an re nd ti es or at en ed st nt ha".split()
    out = []
    for _ in range(words):
        out.append("".join(rng.choices(parts, k=rng.choice([1, 1, 2, 3]))) + ("." if rng.random() < 0.08 else ""))
    return " ".join(out)


def edited(text: str, seed: int, share: float) -> str:
    """The text with a share of its words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for at in rng.sample(range(len(words)), int(share * len(words))):
        words[at] = f"x{seed}y{at}"
    return " ".join(words)


def odd_texts() -> list[str | None]:
    base, passage = make_prose(1, 300), make_prose(2, 70)
    near = [edited(base, k, 0.02 * (k % 4)) for k in range(12)]
    return [
        None, "", " ", "\n\n\t ", "a", "A b", "a b c d", "a b c d e", "A B C D E", "a  b\n c d e f", "x" * 3000, "ab " * 2000,
        base, base, base, *near, *[make_prose(50 + k, 40) + " " + passage + "\n" + make_prose(90 + k, 30) for k in range(6)],
        "line one here\nline two here\nline one here\n\n\nline one here", " leading", "trailing ", "two  blanks   three ",
        "É é ß Straße ÀÉ ﬁ ½ İ ς Σ x y ệ इ 漢字 かな 🙂🙂 a​b", "tab\tand\rreturn\x0bvt\x0cff\x1cfs\x85nel",
        "<|endoftext|> mid<|endoftext|>dle <s> </s> <unk>", "it's we'll they're 12,345.67 --- ... a1b2", "one ▁ two▁three",
        "\x00nul inside\x00", "#*$%&|<> | | 1 2 3 | ###", make_prose(3, 9), make_prose(4, 5000),
    ]


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents with every odd text, null ids apart, in a few partitions."""
    rows = [(k * 3 + 1, t, "en" if k % 3 else None, f"s{k % 4}" if k % 5 else None, 7) for k, t in enumerate(odd_texts())]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def texts(corpus):
    return {r["doc_id"]: r["text"] for r in corpus.collect()}


@pytest.fixture(scope="session")
def prose():
    return make_prose


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Nulls in every column, repeated rows, and extra columns whose names clash
    with those that the operators add."""
    made = "size int, shard string, slot string, n_words string, items string, secrets int, n_tokens string, language int, row int, copies int, node string"
    rows = [(None,) * 16, (1, "a b c d e f", "en", "s", 1, *range(2), *"ab", "x", 3, "y", 4, 5, 6, "z")] * 2
    rows += [(2, None, None, None, None, *[None] * 11), (None, "text without an id " * 5, *[None] * 14)]
    rows = [r if r[0] != 1 else (1, "a b c d e f", "en", "s", 1, 1, "a", "b", "c", "d", 1, "e", 2, 3, 4, "f") for r in rows]
    return spark.createDataFrame(rows, f"{SCHEMA}, {made}")


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
