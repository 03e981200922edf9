"""Stages of the corpus pipeline on small made-up tables."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corpus_pipeline
from clickscope.llm.byte_bpe import ByteBpe


def test_exact_dedup_judges_repeated_and_missing_ids_by_text(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (1, "c"), (2, "c"), (2, "d"), (3, "ab"), (None, "e"), (None, "e"), (None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    expected = [(1, "a b"), (1, "c"), (2, "d"), (None, "e"), (None, "e"), (None, "f")]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)


def test_tokenizing_tells_whether_ids_give_back_the_text(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one é\n"), (2, ""), (3, None)], "doc_id long, text string")
    assert [r["restored"] for r in corpus_pipeline.tokenize(spark, docs, "").collect()] == [True] * 3

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def wrong(texts: pa.Array) -> pa.Array:
        return pa.array([[0]] * len(texts), pa.list_(pa.int32()))

    monkeypatch.setattr(ByteBpe, "encode", lambda self, text: wrong(text))
    assert [r["restored"] for r in corpus_pipeline.tokenize(spark, docs, "").collect()] == [False] * 3


def write_tables(spark, folder, docs, labels, items):
    tables = {
        "documents": (docs, "doc_id long, text string, source string, text_digest string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_whole_pipeline(spark, tmp_path):
    """Each kind of unwanted document goes and clean ones stay; made-up insults stand in for real ones."""
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(n))
    toxic = [text(20) + " zonkface " + text(10) + " zonkface zonkhead" for _ in range(40)]
    clean = [text(40) for _ in range(80)]
    item = "how many of the seven blue boats will return to the old harbour before the storm begins at night"
    near = clean[0].replace(clean[0].split()[-1], "other")
    more = [clean[1], clean[1].replace(" ", "  "), near, f"{text(20)} {item} {text(20)}", None, "", "x" * 30_000, text(20_000)]
    texts = toxic + clean + more
    docs = [(i, t, None, "kept") for i, t in enumerate(texts)]
    labels = [(i, 1, int(i < 40)) for i in [*range(120), 127]]
    write_tables(spark, tmp_path, docs + docs[50:52], labels, [(1, item), (2, None)])
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = sorted(r["doc_id"] for r in out)
    # Of exact copies the longest text stays, of near copies the first.
    gone = {*range(40), 41, 120, 122, 123}
    assert len(ids) == len(set(ids)) and set(ids) | {124, 125} == set(range(len(texts))) - gone | {124, 125}
    assert len({124, 125} & set(ids)) == 1  # null counts as empty
    assert all(r["restored"] and r["n_tokens"] == len(r["token_ids"]) and r["text_digest"] == "kept" for r in out)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
