"""The stages over a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_out_what_they_should(spark, tmp_path):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]

    def words(n):
        return rng.choices(vocabulary, k=n)

    item, shared = words(30), words(80)
    rows = [(k, " ".join(words(150)), "en") for k in range(60)]
    rows += [(100, rows[3][1], "en"), (101, rows[4][1] + " more", "en"), (102, "too short", "en"), (103, None, None)]
    rows += [(110, " ".join(words(100) + shared), "en"), (111, " ".join(words(100) + shared), "en")]
    rows += [(120, " ".join(words(80) + item + words(40)), "en"), (3, rows[3][1], "en")]
    # The last columns have names that the operators use for their own.
    docs = [(*r, "web", len(r[1] or ""), 1, 2, 3) for r in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row_key int, N_REMOVED int, own int"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, left, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        left = spark.read.parquet(f"{tmp_path}/{k}")
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars", "row_key", "N_REMOVED", "own"], name
        assert {tuple(r) for r in left.select("row_key", "N_REMOVED", "own").distinct().collect()} == {(1, 2, 3)}, name
    texts = {r.doc_id: r.text for r in left.collect()}
    assert sorted(texts) == [*range(60), 110, 111] and left.count() == 62
    assert len(texts[110].split()) == 180 and len(texts[111].split()) == 100
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)
