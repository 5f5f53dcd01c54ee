"""The stages that turn documents into token files, each on small tables."""

import pytest

import corpus_pipeline as pipeline
from storelens.llm.quality_scores import GOOD, score_quality

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string"


def rows_of(texts):
    return [(i, text, "en", "web", len(text or ""), "own") for i, text in texts]


def ids(df):
    return sorted(r.doc_id for r in df.collect())


@pytest.fixture(scope="module")
def words():
    return [f"word{i}" for i in range(200)]


def test_rows_with_equal_ids_are_judged_by_their_own_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    scores = score_quality(docs, spark.read.parquet(f"{small}/labels.parquet"))
    good, bad = scores.where(f"score >= {GOOD}").first().doc_id, scores.where(f"score < {GOOD}").first().doc_id
    both = docs.unionByName(docs.where(f"doc_id = {bad}").selectExpr(f"{good}L doc_id", "text", "lang", "source", "n_chars"))
    kept = pipeline.keep_good(spark, both, small)
    assert kept.columns == docs.columns
    expected = {r.doc_id for r in score_quality(both, spark.read.parquet(f"{small}/labels.parquet")).where(f"score >= {GOOD}").collect()}
    assert {r.doc_id for r in kept.collect()} == expected
    text = docs.where(f"doc_id = {bad}").first().text
    assert not [r for r in kept.collect() if r.text == text]


def test_one_of_each_group_of_near_copies_stays(spark, small, words):
    near = " ".join(words[:-1] + ["other"])
    texts = [(5, " ".join(words)), (3, near), (3, near), (7, "quite another text of a few words"), (8, ""), (9, None), (None, near), (2, "a b"), (2, "c d")]
    kept = pipeline.keep_distinct(spark, spark.createDataFrame(rows_of(texts), COLUMNS), small)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "key"]
    assert ids(kept) == [2, 3, 7, 8, 9]
    assert ids(pipeline.keep_distinct(spark, spark.createDataFrame([], COLUMNS), small)) == []


def test_documents_with_benchmark_items_go(spark, small):
    item = spark.read.parquet(f"{small}/benchmark.parquet").first().text
    texts = [(1, f"Before it. {item} And after."), (2, "Nothing of the kind."), (3, None), (None, "no id")]
    assert ids(pipeline.keep_unleaked(spark, spark.createDataFrame(rows_of(texts), COLUMNS), small)) == [2, 3]


def test_the_sample_holds_what_the_mix_draws(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = pipeline.keep_mixed(spark, docs, small)
    assert ids(kept) == ids(pipeline.mix_sources(docs).where("sampled"))


def test_tokens_are_counted_per_document(spark, small):
    found = pipeline.write_tokens(spark, spark.createDataFrame(rows_of([(4, "two words"), (1, ""), (2, None)]), COLUMNS), small)
    assert [(r.doc_id, r.n_tokens > 1) for r in found.orderBy("doc_id").collect()] == [(1, False), (2, False), (4, True)]
