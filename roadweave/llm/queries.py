"""Jobs over a folder of tables: each applies one operator to a whole table and
returns a digest of the result."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadweave import session
from roadweave.llm import (
    decontaminate,
    language_id,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    quality,
    repeated_text,
    secrets,
    sharding,
    token_counts,
    token_files,
    whitening,
)

from roadweave.llm.rows import shared_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes."""
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.crc32(body).alias("text_crc32"))
    return sharding.shard_records(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or dropped so that small sources weigh more."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def tokenize_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None, path: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the documents as token files and return the index read from them."""
    path = path or session.work_dir(spark, "token-files")
    docs = _table(spark, folder, "documents")
    token_files.write_token_files(docs, path, _tokenizer("word_bpe_49k.json", tokenizers), end_id)
    return token_files.token_index(spark, path)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Token count of every document, and whether it is over a model's limit."""
    docs = _table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model", tokenizers), keep=["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document."""
    found = secrets.scan_secrets(_table(spark, folder, "documents"), keep=["doc_id"])
    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages that occur twice are cut."""
    cut = repeated_text.remove_repeated_text(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs, benchmark = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return decontaminate.mark_benchmark_text(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; its source takes the place of a host."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_trigrams(docs)
    return language_id.identify_languages(docs, model, declared=F.col("lang"), host=F.col("source"), keep=["doc_id"])


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its visible text, markup and address."""
    model = language_id.fit_trigrams(_table(spark, folder, "documents"))
    visible = F.regexp_replace("html", r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    pages = _table(spark, folder, "pages").withColumn("visible", visible)
    declared = F.nullif(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]{2})""", 1), F.lit(""))
    return language_id.identify_languages(
        pages, model, "visible", declared=declared, url=F.col("url"), keep=["page_id", "url"]
    )


def _with_ids_crc32(rows: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the crc32 of the ids as little-endian 32-bit numbers."""

    def digest(batches):
        for batch in batches:
            ids = [tokens.values.to_numpy().astype("<u4", copy=False).tobytes() for tokens in batch.column("tokens")]
            at = batch.schema.get_field_index("tokens")
            yield batch.set_column(at, "ids_crc32", pa.array([zlib.crc32(i) for i in ids], pa.int64()))

    kinds = [f"`{n}` {'long' if n == 'tokens' else kind}" for n, kind in rows.dtypes]
    return rows.mapInArrow(digest, ", ".join(kinds).replace("`tokens`", "ids_crc32"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None, capacity: int = 2048) -> DataFrame:
    """Every document's place in as few training sequences as possible."""
    docs = _table(spark, folder, "documents")
    return _with_ids_crc32(packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json", tokenizers), capacity))


def repeated_word_runs(docs: DataFrame) -> DataFrame:
    """Digest of the periodic runs of every document, with the run of the most repeats: of
    several, the first, then the one with the shortest period."""
    found = periodic_runs.mark_runs(docs, keep=["doc_id"])
    rank = lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run"))
    found = found.withColumn("most", F.array_max(F.transform("runs", rank))["run"])
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000L * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """Every embedding on the first whitened axes, one row for each axis, with how well they
    are whitened: the largest entry of their covariance less the identity."""
    rows, fit = whitening.whiten(_table(spark, folder, "embeddings"), components=components)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], columns)
    rows = shared_table(rows, "whitened-vectors")
    axes = range(fit.matrix.shape[1])
    distinct = rows.groupBy("x").agg(F.any_value("whitened").alias("w"))
    products = [F.avg(F.col("w")[i] * F.col("w")[j]) - F.avg(F.col("w")[i]) * F.avg(F.col("w")[j]) for i in axes for j in axes]
    found = distinct.agg(F.array(*products).alias("c")).first()["c"]
    error = max([abs(c - (k // len(axes) == k % len(axes))) for k, c in enumerate(found)], default=None)
    sums = F.array(*[F.lit(int(s)).cast("long") for s in fit.sums])
    away = F.zip_with("x", sums, lambda x, s: (x * fit.n - s) * (x * fit.n - s))
    shares = F.array(*[F.lit(float(v)) for v in fit.variances / fit.variances.sum()])
    return rows.select(
        F.col("id").alias("vec_id"),
        F.aggregate(away, F.lit(0).cast("long"), lambda total, a: total + a).alias("deviation"),
        F.posexplode("whitened").alias("axis", "whitened"),
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("axis")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
