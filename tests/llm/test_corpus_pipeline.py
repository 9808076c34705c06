from __future__ import annotations

import random

import corpus_pipeline
from ledgerline.llm.storage import stored


def test_stages_take_effect_and_keep_the_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), "test")
        assert docs.columns == columns
    kept = {r.doc_id for r in docs.collect()}
    assert 0 < len(kept) < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in packed.collect()} == kept


def test_each_stage_takes_the_right_documents(spark, sf0001):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3_000)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    item = max((r.text for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()), key=len)
    story, shared = prose(200), prose(60)
    texts = {
        1: story, 2: story, 3: story.replace(story.split()[90], "other", 1),  # copy, near copy
        4: f"{prose(30)} {shared} {prose(30)}", 5: f"{prose(20)}\n{shared} last words", 6: None,
        7: f"{prose(40)} {item} {prose(40)}", 8: prose(40) + "\n\n" + prose(9), 9: "",
    }
    # column names that the stages might use themselves
    docs = spark.createDataFrame([(i, t, i, "x", i) for i, t in texts.items()],
                                 "doc_id long, text string, _ int, others string, n_removed int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9]
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, sf0001)
    assert cut.columns == docs.columns
    found = {r.doc_id: r for r in cut.collect()}
    assert {i: r.text for i, r in found.items() if i not in (2, 3, 5)} == {
        i: t for i, t in texts.items() if i not in (2, 3, 5)}
    assert found[2].text == "" and len(found[3].text.split()) < 100
    assert found[5].text == " ".join(texts[5].replace(shared, "").split())
    assert all((r["_"], r.others, r.n_removed) == (i, "x", i) for i, r in found.items())
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf0001)
    assert sorted(r.doc_id for r in clean.collect()) == [1, 2, 3, 4, 5, 6, 8, 9]
