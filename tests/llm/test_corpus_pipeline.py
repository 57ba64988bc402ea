"""The corpus pipeline on invented documents (the insults are mild and made up for the test)."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n, *extra: " ".join([*(f"w{rng.randrange(5000)}" for _ in range(n)), *extra])
    rows = [(i, text(40, *(["dunderhead"] if i % 4 == 0 else [])), "en", f"s{i % 3}", 1) for i in range(400)]
    rows += [(1000 + i, rows[4 * i + 1][1], "en", "s1", 1) for i in range(50)] + [(2000, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows if "dunderhead" not in (r[1] or "")}
    single = corpus_pipeline.drop_copies(spark, clean, str(tmp_path))
    assert single.columns == docs.columns
    assert sorted(r.doc_id for r in single.collect()) == [*(i for i in range(400) if i % 4), 2000]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} <= {r.doc_id for r in single.collect()}
    assert packed.count() >= 300
