"""Language ID by fusing evidence with Bayes' rule.

The text's own likelihood under each language (byte trigrams) is combined with
the language that the markup declares, the suffix of the address, and a prior
for the host.  How far a declaration or suffix can be trusted, and the priors,
are counted over all rows.  A host with few pages leans on its parent domain,
and that on the whole table.

Bayes' rule only weighs the model's languages against each other.  A text in none
of them is told by its likelihood itself, which is far below what labelled texts
reach.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadweave.llm.rows import shared_table, with_text_columns
from roadweave.llm.text_arrays import text_bytes

_CODES = 1 << 15
#: Letters by byte: ASCII in lower case, bytes of other characters as they are, the rest blank.
_LETTERS = np.array(
    [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], dtype=np.uint32
)
#: Neighbouring trigrams repeat each other's evidence; this share of it counts.
TEXT_WEIGHT = 0.3
#: By how much the mean log likelihood of a text of one trigram may fall short by
#: chance; with more trigrams it is less by the root of their number.
_CHANCE = 20.0
#: By how much a text may be less likely, per trigram, than the least likely labelled ones.
_MARGIN = 1.0


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram code at every byte, and the offsets of the rows.  The last two of
    a row reach into the next and are left out by ``_row_sums``."""
    data, offsets = text_bytes(column)
    letters = np.full(len(data) + 2, 32, dtype=np.uint32)
    letters[:-2] = _LETTERS[data]
    codes = (letters[:-2] * 0x1F123BB5 + letters[1:-1] * 0x159A55E5 + letters[2:] * 0x6C8E9CF5) & 0xFFFFFFFF
    return (codes.astype(np.uint32) >> 17).astype(np.int32), offsets


@dataclass
class TrigramModel:
    """Logarithmic trigram probabilities, one row for each language, and the least
    fit that a text in each language has."""

    languages: tuple[str, ...]
    weights: np.ndarray
    least_fit: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Log likelihood of every row's text under every language."""
        codes, offsets = _trigrams(column)
        ends = np.maximum(offsets[1:] - 2, offsets[:-1])
        out = np.empty((len(column), len(self.languages)))
        for k, weights in enumerate(self.weights):
            sums = np.concatenate([[0.0], np.cumsum(weights[codes], dtype=np.float64)])
            out[:, k] = sums[ends] - sums[offsets[:-1]]
        return out

    def fits(self, column: pa.Array, scores: np.ndarray) -> np.ndarray:
        """Mean log likelihood of a trigram of every row under every language, with
        the allowance for chance.  A text without trigrams fits all."""
        _, offsets = text_bytes(column)
        n = np.maximum(np.diff(offsets) - 2, 0)[:, None]
        return np.where(n > 0, (scores + _CHANCE * np.sqrt(n)) / np.maximum(n, 1), np.inf)

    def knows(self, column: pa.Array, scores: np.ndarray) -> np.ndarray:
        """Whether every row's text can be in one of the languages."""
        return (self.fits(column, scores) >= self.least_fit).any(axis=1)


def fit_trigrams(
    labelled: DataFrame,
    languages: Sequence[str] = ("de", "en", "es", "fr"),
    text: str = "text",
    language: str = "lang",
    sample_rows: int = 20_000,
) -> TrigramModel:
    """Count trigrams in a random sample of about ``sample_rows`` labelled texts.

    A quarter of the sample isn't counted but shows how well new texts fit their
    language; the least likely in a thousand are taken for wrong labels.  A
    language without texts in that quarter takes the lowest limit of the others;
    if there are none at all, every text passes.
    """
    languages = tuple(languages)
    rows = labelled.select(F.col(text).alias("text"), F.lower(language).alias("lang"))
    rows = rows.where(F.col("lang").isin(*languages) & F.col("text").isNotNull())
    total = rows.count()
    rows = rows.sample(min(1.0, sample_rows / max(total, 1)), seed=5)
    held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0

    def count(batches):
        counts = np.zeros((len(languages), _CODES), dtype=np.int64)
        for batch in batches:
            codes, offsets = _trigrams(batch.column(0))
            labels = np.array([languages.index(v) for v in batch.column(1).to_pylist()], dtype=np.int64)
            np.add.at(counts, (np.repeat(labels, np.diff(offsets)), codes), 1)
        which, code = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(which, pa.int32()), pa.array(code, pa.int32()), pa.array(counts[which, code])], ["which", "code", "n"]
        )

    counts = np.full((len(languages), _CODES), 0.5)
    found = rows.where(~held_out).mapInArrow(count, "which int, code int, n long").groupBy("which", "code").agg(F.sum("n").alias("n"))
    table = found.toArrow()  # at most one row for each language and code
    counts[table["which"].to_numpy(), table["code"].to_numpy()] += table["n"].to_numpy()
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    model = TrigramModel(languages, weights, np.full(len(languages), -np.inf))

    def fit(batches):
        for batch in batches:
            fits = model.fits(batch.column(0), model.scores(batch.column(0)))
            labels = np.array([languages.index(v) for v in batch.column(1).to_pylist()], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(fits[np.arange(len(labels)), labels])], ["which", "fit"])

    fitted = rows.where(held_out).mapInArrow(fit, "which int, fit double").where(F.col("fit") < float("inf"))
    least = {r["which"]: r["least"] - _MARGIN for r in fitted.groupBy("which").agg(F.percentile("fit", F.lit(0.001)).alias("least")).collect()}
    lowest = min(least.values(), default=-np.inf)
    return TrigramModel(languages, weights, np.array([least.get(k, lowest) for k in range(len(languages))]))


def parent_domain(host: Column) -> Column:
    """The host without its first label, if two or more remain."""
    return F.regexp_replace(host, r"^[^.]+\.(?=[^.]+\.[^.]+)", "")


def _evidence(scored: DataFrame, column: str, languages: Sequence[str], smoothing: float) -> DataFrame:
    """For every value of a column, the log probability of the value given each
    language, relative to its overall frequency."""
    sums = [F.sum(F.col("belief")[k]).alias(f"n{k}") for k in range(len(languages))]
    by_value = scored.where(F.col(column).isNotNull()).groupBy(column).agg(*sums)
    n = sum((F.col(f"n{k}") for k in range(1, len(languages))), F.col("n0"))
    totals = by_value.agg(F.sum(n).alias("all"), *[F.sum(f"n{k}").alias(f"t{k}") for k in range(len(languages))])
    share = n / F.col("all")
    logs = [F.log((F.col(f"n{k}") + smoothing * share) / (F.col(f"t{k}") + smoothing) / share) for k in range(len(languages))]
    return by_value.join(F.broadcast(totals)).select(F.col(column).alias(f"__{column}"), F.array(*logs).alias(f"{column}_log"))


def _host_priors(scored: DataFrame, languages: Sequence[str], smoothing: float) -> DataFrame:
    """Log prior of every language for each host: host counts, smoothed by those
    of the parent domain, smoothed by those of the whole table."""
    ks = range(len(languages))

    def sums(prefix: str) -> list[Column]:
        return [F.sum(F.col("belief")[k] if prefix == "h" else f"h{k}").alias(f"{prefix}{k}") for k in ks]

    def total(prefix: str) -> Column:
        return sum((F.col(f"{prefix}{k}") for k in ks[1:]), F.col(f"{prefix}0"))

    hosts = scored.where("host is not null").groupBy("host", "domain").agg(*sums("h"))
    domains = hosts.groupBy(F.col("domain").alias("of")).agg(*sums("d"))
    everything = hosts.agg(*sums("a"))
    joined = hosts.join(domains, F.col("domain") == F.col("of")).join(F.broadcast(everything))
    logs = []
    for k in ks:
        overall = (F.col(f"a{k}") + 1) / (total("a") + len(languages))
        domain = (F.col(f"d{k}") + smoothing * overall) / (total("d") + smoothing)
        logs.append(F.log((F.col(f"h{k}") + smoothing * domain) / (total("h") + smoothing)))
    return joined.select(F.col("host").alias("__host"), F.array(*logs).alias("host_log"))


def identify_languages(
    rows: DataFrame,
    model: TrigramModel,
    text: str = "text",
    declared: Column | None = None,
    url: Column | None = None,
    host: Column | None = None,
    keep: Sequence[str] | None = None,
    least: float = 0.5,
    smoothing: float = 5.0,
) -> DataFrame:
    """Add ``language``, its probability ``confidence``, and ``accepted``.

    ``declared`` is the language that the markup names, ``url`` the address
    (its host and suffix are evidence), ``host`` overrides the host.  Evidence
    that is missing or null counts for nothing.  A row is accepted if its text has
    a letter, can be in one of the model's languages at all, and a language reaches
    ``least``.  The language of a text without letters is null; that of a text in
    none of the languages is the nearest one, and the text is no evidence for others.  Repeated rows are each judged; columns with the names of the
    new ones are replaced.
    """
    languages = model.languages
    keep = [c for c in (rows.columns if keep is None else keep) if c.lower() not in {"language", "confidence", "accepted"}]
    none = F.lit(None).cast("string")
    site = host if host is not None else F.lower(F.try_parse_url(url, F.lit("HOST"))) if url is not None else none
    suffix = F.regexp_extract(F.try_parse_url(url, F.lit("HOST")), r"\.([A-Za-z]+)$", 1) if url is not None else none
    code = F.lower(F.substring(declared.cast("string"), 1, 2)) if declared is not None else none
    body = F.col(text).cast("string")
    source = rows.select(
        F.struct(*keep).alias("row"),
        F.when(body.rlike(r"\p{L}"), body).alias("body"),
        code.alias("declared"),
        suffix.alias("suffix"),
        site.cast("string").alias("host"),
    )

    def score(texts: pa.Array) -> list:
        scores = model.scores(texts)
        logs = TEXT_WEIGHT * scores
        logs -= logs.max(axis=1, keepdims=True)
        belief = np.exp(logs)
        belief /= belief.sum(axis=1, keepdims=True)
        known = np.array(texts.is_valid())
        fitting = pa.array(known & model.knows(texts, scores))
        return [[list(x) for x in logs], [list(x) if k else None for x, k in zip(belief, known)], fitting]

    new = "text_log array<double>, belief array<double>, fitting boolean"
    signals = ["declared", "suffix", "host"]
    scored = shared_table(with_text_columns(source, "body", new, score, signals).where("fitting"), "language-signals")
    scored = scored.withColumn("domain", parent_domain(F.col("host")))
    tables = {"host": shared_table(_host_priors(scored, languages, smoothing), "host-priors")}
    for column in ("declared", "suffix"):
        tables[column] = shared_table(_evidence(scored, column, languages, smoothing), f"{column}-evidence")

    judged = with_text_columns(source, "body", new, score, ["row", *signals])
    for column, table in tables.items():
        judged = judged.join(table, F.col(column) == F.col(f"__{column}"), "left")
    logs = [
        F.col("text_log")[k] + sum((F.coalesce(F.col(f"{c}_log")[k], F.lit(0.0)) for c in tables), F.lit(0.0))
        for k in range(len(languages))
    ]
    judged = judged.withColumn("logs", F.array(*logs)).withColumn("top", F.array_max("logs"))
    weights = F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    best = F.array(*map(F.lit, languages))[F.array_position("logs", F.col("top")).cast("int") - 1]
    known = F.col("belief").isNotNull()
    return judged.select(
        "row.*",
        F.when(known, best).alias("language"),
        F.when(known, 1 / weights).alias("confidence"),
        F.coalesce(F.col("fitting") & (1 / weights >= least), F.lit(False)).alias("accepted"),
    )
