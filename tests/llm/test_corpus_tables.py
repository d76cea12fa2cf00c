"""Sharding, mixing, language ID and the pipeline over small made-up tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadweave.llm import language_id, mixing, sharding


def check_shards(rows, texts, shards):
    largest, by_shard = max(r["size"] for r in rows), defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16
        by_shard[r["shard"]].append(r)
    mean = sum(r["size"] for r in rows) / shards
    assert set(by_shard) <= set(range(shards))
    for k in range(shards):
        assert abs(sum(r["size"] for r in by_shard[k]) - mean) <= largest
        assert sorted(r["slot"] for r in by_shard[k]) == list(range(len(by_shard[k])))


def test_shards_are_even_and_slots_gapless(spark, corpus, texts):
    check_shards(sharding.shard_records(corpus, 4).collect(), texts, 4)


def test_a_hot_text_is_spread_over_shards(spark):
    texts = {k: "the same text" * 9 if k % 3 else f"text {k}" * 12 for k in range(3000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = sharding.shard_records(docs, 10, samples_per_range=2).collect()
    check_shards(rows, texts, 10)
    assert len({r["shard"] for r in rows if r["doc_id"] % 3}) >= 7


def test_copies_follow_the_poisson_distribution(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "'text' as text", "if(id < 30000, 'big', 'small') as source")
    targets = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    targets = targets.where("source != 'absent'")
    copies = Counter(r["doc_id"] for r in mixing.mix_sources(docs, targets).collect())
    for ids, rate in ((range(30_000), 2 / 3), (range(30_000, 40_000), 2.0)):
        seen = Counter(copies.get(k, 0) for k in ids)
        for n in range(5):
            odds = math.exp(-rate) * rate**n / math.factorial(n)
            assert abs(seen[n] / len(ids) - odds) < 5 * math.sqrt(odds / len(ids))


def test_a_large_rate_and_a_null_source(spark):
    docs = spark.createDataFrame([(1, "a", None), *[(k, "abcdefgh" * 400, "s") for k in range(2, 9)]], "doc_id long, text string, source string")
    targets = spark.createDataFrame([(None, 1.0), ("s", 3.0)], "source string, weight double")
    rate = (7 * 3201 + 2) / 4 / 2
    copies = Counter(r["doc_id"] for r in mixing.mix_sources(docs, targets).collect())
    assert abs(copies[1] - rate) < 6 * math.sqrt(rate)


def test_the_same_input_gives_the_same_mix(corpus):
    mixes = [sorted(r["doc_id"] for r in mixing.mix_sources(corpus.repartition(n)).collect()) for n in (2, 5)]
    assert mixes[0] == mixes[1]


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_id.fit_trigrams(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1 and length(text) > 40")
    rows = language_id.identify_languages(held_out, model).collect()
    assert sum(r["language"] == r["lang"] for r in rows) >= 0.97 * len(rows)


def test_host_and_markup_decide_where_the_text_does_not(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_id.fit_trigrams(docs)
    site = F.concat(F.lit("https://www."), F.col("lang"), F.lit(".example."), F.when(F.col("lang") == "en", "org").otherwise(F.col("lang")), F.lit("/"))
    pages = docs.select("doc_id", "text", site.alias("url"), "lang")
    pages = pages.union(spark.createDataFrame([(-1, "xq", "https://www.de.example.de/x", "de"), (-2, "xq", "no address", None), (-3, None, None, None)], pages.schema))
    found = {r["doc_id"]: r for r in language_id.identify_languages(pages, model, declared=F.col("lang"), url=F.col("url")).where("doc_id < 0").collect()}
    assert found[-1]["language"] == "de" and found[-1]["confidence"] > found[-2]["confidence"]
    assert found[-3]["language"] is None and not found[-3]["accepted"]


#: Sentences in languages outside the model, and letter noise made up for the test.
FOREIGN = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
    "Все люди рождаются свободными и равными в своем достоинстве и правах.",
    "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
    "xq zvkj wpqh rtkzz bvnm qwpx jjkz hgfd plmk wxyz qzx vbn mkjh trwq zzxp lkjq wvbx nmqz",
]


def test_texts_in_other_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    model = language_id.fit_trigrams(docs.where("doc_id % 2 = 0"))
    foreign = spark.createDataFrame([(-1 - k, t, "en") for k, t in enumerate(FOREIGN)], docs.schema)
    rows = language_id.identify_languages(docs.where("doc_id % 2 = 1").union(foreign), model, declared=F.col("lang")).collect()
    assert [r["text"] for r in rows if r["doc_id"] < 0 and r["accepted"]] == []
    known = [r["accepted"] for r in rows if r["doc_id"] >= 0 and r["language"]]
    assert sum(known) >= 0.99 * len(known)


@pytest.mark.parametrize("rows", ["odd_rows", "no_documents"])
def test_operators_and_stages_take_odd_and_empty_tables(spark, request, rows, tmp_path):
    docs = request.getfixturevalue(rows)
    spark.createDataFrame([(1, "some passage")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sharding.shard_records(docs, 3).count() == docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns or name == "shards"
        assert len(out.collect()) <= 3 * docs.count() + 20


def test_documents_delivered_twice_stay_once(spark, prose, tmp_path):
    rows = [(k, prose(k, 60)) for k in range(5)] * 2 + [(None, prose(1, 60)), (None, prose(9, 60)), (None, prose(9, 60)), (1, prose(8, 60))]
    rows += [(7, ""), (7, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, str(tmp_path)).collect()
    expected = {(k, prose(k, 60)): 1 for k in range(5)} | {(None, prose(9, 60)): 1, (1, prose(8, 60)): 1, (7, ""): 2, (None, None): 1}
    assert Counter(map(tuple, kept)) == expected


def test_stages_leave_columns_of_the_input_alone(spark, corpus, tmp_path):
    benchmark = [("b1", "ten words that no other text of this small corpus has anywhere")]
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    names = ["n_words", "items", "language", "hit_words", "row", "key"]
    docs = corpus.where("text is not null").select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.select(*names).distinct().collect()] == [tuple(f"own {n}" for n in names)]


def test_the_pipeline_keeps_one_of_each_group(spark, corpus, texts, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    passage = texts[max(texts)]
    spark.createDataFrame([(1, " ".join(passage.split()[50:90]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.without_near_duplicates(spark, corpus, str(tmp_path)).collect()}
    copies = [k for k, t in texts.items() if t == texts[37]]
    assert len(copies) >= 3 and kept & set(copies) == {min(copies)}
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and max(texts) not in {r["doc_id"] for r in rows}
    assert {"shard", "slot", *corpus.columns} <= set(rows[0].asDict())
