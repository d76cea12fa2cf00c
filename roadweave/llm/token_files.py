"""Token files: Parquet with one row per document and its token ids as a list.

Ids are dictionary-encoded, counts and document ids delta-encoded.  Rows are in
document order, in row groups and pages of bounded size with a page index, so a
reader can fetch the counts without the ids, or the ids of a few documents
without the rest of the file.
"""

from __future__ import annotations

import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadweave.llm.rows import with_text_columns

#: Words kept by each worker; the cache starts anew when full.
CACHE_ENTRIES = 600_000

#: One word of Latin letters that are already in composed form, and at most one mark after it.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where no dictionary is used
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordIds(dict):
    """Packed token ids by blank-separated word.

    The tokenizer drops white space before it merges, so words are independent.
    Plain Latin words go straight to its merge model; all others through the
    whole tokenizer.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _byte_letters()

    def _merge(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(word)]

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain is None:
            packed = self._pack(self.tokenizer.encode(word, add_special_tokens=False).ids if word else [])
        elif plain[1] == word and word.lower() == word:
            packed = self._pack(self._merge(word))
        else:  # the word itself may be known
            packed = self[plain[1].lower()] + (self._pack(self._merge(plain[2])) if plain[2] else b"")
        if len(word) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def load_words(file: str) -> WordIds:
    """The tokenizer of a file with its word cache, once for each worker."""
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(SparkFiles.get(file)))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize every whole text, append ``end_id`` and write the ids to a new
    folder, in ascending order of ``doc_id`` over all files.

    The tokenizer must drop white space and keep words apart.  Null and empty
    texts have the end id only.  Documents without an id come first.  Repeated
    rows are each written; other columns are left out.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    file, end = tokenizer_file.rpartition("/")[2], np.array([end_id], dtype="<u4").tobytes()

    def encode(texts: pa.Array) -> list:
        words = load_words(file)
        packed = [words.encode(t or "") + end for t in texts.to_pylist()]
        sizes = np.array([len(p) // 4 for p in packed], dtype=np.int64)
        ids = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
        return [pa.array(sizes), pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), ids)]

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    rows = with_text_columns(rows, "text", "n_tokens long, tokens array<int>", encode, ["doc_id"])
    rows.withColumn("part", F.spark_partition_id()).write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files: ``doc_id``, ``n_tokens``, ``tokens``, ``part``."""
    return spark.read.schema("doc_id long, n_tokens long, tokens array<int>, part int").parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole sequence: ``doc_id``, ``start``,
    ``n_tokens``, and ``ids_crc32`` over the ids as little-endian 32-bit numbers.

    Documents with the same id follow each other in any order.
    """
    rows = read_token_files(spark, path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one row for each file
    starts, at = {}, 0
    for row in parts:
        starts[row["part"]], at = at, at + row["n"]

    def locate(batches):
        for batch in batches:
            sizes, ids = batch.column(2).to_numpy(), batch.column(3)
            data = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            ends = np.cumsum(sizes)
            crcs = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(crcs, pa.int64())],
                ["part", "doc_id", "n_tokens", "ids_crc32"],
            )

    found = rows.select("part", "doc_id", "n_tokens", "tokens").mapInArrow(
        locate, "part int, doc_id long, n_tokens long, ids_crc32 long"
    )
    before = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spark.createDataFrame(list(starts.items()) or [(0, 0)], "part int, part_start long")
    start = F.col("part_start") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return found.join(F.broadcast(offsets), "part").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
