"""Quality rules: how far a text's make-up is from that of known languages.

For every document two histograms are taken: its characters by class and its
most common function words.  Their Jensen-Shannon distance to the histograms of
each language, summed over the corpus, tells prose from lists, code and noise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadweave.llm.rows import shared_table

#: White space between words: blank and the ASCII controls tab to carriage return.
_SPACE = r"\x20\x09-\x0D"

#: Character classes; what none of them takes is a class of its own.
CLASSES = (r"a-z", r"A-Z", r"0-9", _SPACE, r".,;:!?'\"()-", r"\x{80}-\x{10FFFF}")

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it on with as "
    "der die und den von zu das mit sich des auf ist "
    "de la le et les en un une que est pour qui "
    "el y a los del se las por con para su al"
).split()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, width: int) -> Column:
    """Words inside windows of ``width`` words that the text has twice or more."""

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda w, at: F.struct(w.alias("w"), at.alias("at"))))

        def starts(found: Column) -> Column:
            twin = lambda pair, k: (pair["w"] == F.get(found, k - 1)["w"]) | (pair["w"] == F.get(found, k + 1)["w"])
            return F.sort_array(F.transform(F.filter(found, lambda p, k: F.coalesce(twin(p, k), F.lit(False))), lambda p: p["at"]))

        def reach(at: Column) -> Column:
            step = lambda x, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - x, F.lit(width)))
            return F.aggregate(F.transform(at, step), F.lit(0), lambda total, x: total + x)

        return let(let(pairs, starts), reach)

    def count(hashes: Column) -> Column:
        n = F.size(hashes)
        window = lambda at: F.xxhash64(*[F.get(hashes, at + k) for k in range(width)])
        windows = F.transform(F.sequence(F.lit(0), n - width), window)
        some = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
        return F.when(n >= width, let(windows, some)).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def _features(docs: DataFrame, doc_id: str, text: str, language: str) -> DataFrame:
    """Counts and histograms of every text."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.lower(language).alias("lang"), body.alias("body"))
    rows = rows.withColumn("words", F.filter(F.split("body", f"[{_SPACE}]+"), lambda w: w != ""))
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    classes = [F.length("body") - F.length(F.regexp_replace("body", f"[{c}]+", "")) for c in CLASSES]
    common = F.filter(F.transform("words", lambda w: F.lower(w)), lambda w: w.isin(*COMMON_WORDS))
    word_counts = lambda joined: F.array(
        *[
            ((F.length(joined) - F.length(F.replace(joined, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("long")
            for w in COMMON_WORDS
        ]
    )
    return rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words"), 5).cast("long").alias("n_repeat_words"),
        F.length("body").cast("long").alias("n_chars"),
        F.array(*[c.cast("long") for c in classes]).alias("classes"),
        let(F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")), word_counts).alias("common"),
    )


def _with_rest(counts: Column, total: Column) -> Column:
    """Shares of the total, with what isn't counted as the last."""
    rest = total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(F.concat(counts, F.array(rest)), lambda n: n / F.greatest(total, F.lit(1)))


def _divergence(shares: Column, reference: Sequence[float]) -> Column:
    """Jensen-Shannon distance: 0 for equal histograms, 1 for disjoint ones."""

    def part(p: Column, q: Column) -> Column:
        half = (p + q) / 2
        term = lambda x: F.when(x > 0, x * F.log2(x / half)).otherwise(0.0)
        return term(p) + term(q)

    parts = F.zip_with(shares, F.array(*[F.lit(float(x)) for x in reference]), part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judge_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    languages: Sequence[str] = ("de", "en", "es", "fr"),
    most_class_distance: float = 0.25,
    most_word_distance: float = 0.24,
    short_text_allowance: float = 3.0,
    least_chars: int = 200,
    least_words: int = 50,
) -> DataFrame:
    """Counts and verdict for every document, one row for each.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 10 words, or over a
    fifth of them in repeated five-word windows), ``kept``, and the distances
    ``class_distance`` and ``word_distance`` to the nearest language.

    Texts of fewer than ``least_chars`` characters or ``least_words`` words are too
    short for the respective histogram and aren't judged by it; nor is any text if
    no document of the ``languages`` gives a reference.  Function words are about a
    fifth of prose, so a text without any is only some 0.32 away from it; few words
    scatter more, so the limit rises by ``short_text_allowance`` / ``n_words``.  A
    null text has no words and fails.  Repeated rows are each judged; other columns are left out.
    """
    found = shared_table(_features(docs, doc_id, text, language), "quality-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    sums = [F.sum(F.col("classes")[k]).alias(f"c{k}") for k in range(len(CLASSES))]
    sums += [F.sum(F.col("common")[k]).alias(f"w{k}") for k in range(len(COMMON_WORDS))]
    prose = found.where(~F.col("base_failed") & F.col("lang").isin(*languages)).groupBy("lang")
    references = prose.agg(F.sum("n_chars").alias("chars"), F.sum("n_words").alias("words"), *sums).collect()

    def nearest(counts: str, total: str, prefix: str, n: int, whole: str) -> Column:
        distances = []
        for r in references:
            shares = [r[f"{prefix}{k}"] / r[whole] for k in range(n)]
            distances.append(_divergence(F.col(f"{counts}_shares"), [*shares, max(0.0, 1 - sum(shares))]))
        return F.array_min(F.array(*distances)) if distances else F.lit(0.0)

    found = found.withColumns(
        {
            "classes_shares": _with_rest(F.col("classes"), F.col("n_chars")),
            "common_shares": _with_rest(F.col("common"), F.col("n_words")),
        }
    )
    found = found.withColumns(
        {
            "class_distance": nearest("classes", "n_chars", "c", len(CLASSES), "chars"),
            "word_distance": nearest("common", "n_words", "w", len(COMMON_WORDS), "words"),
        }
    )
    near_classes = (F.col("n_chars") < least_chars) | (F.col("class_distance") <= most_class_distance)
    word_limit = most_word_distance + short_text_allowance / F.greatest("n_words", F.lit(1))
    near_words = (F.col("n_words") < least_words) | (F.col("word_distance") <= word_limit)
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & near_classes & near_words).alias("kept"),
        "class_distance",
        "word_distance",
    )
