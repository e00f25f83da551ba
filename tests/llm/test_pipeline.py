"""The five stages of the corpus pipeline on made-up documents, with odd rows and clashing column names."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_all_columns(spark, out):
    rng = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "re", "su") for b in ("ra", "ti", "so", "ve", "n", "lu", "k")]
    fresh = lambda k: " ".join(rng.choices(words, k=k))
    clean = [fresh(60) for _ in range(200)]
    toxic = [f"{fresh(10)} vile grubhead {fresh(5)} vile grubhead {fresh(10)}" for _ in range(60)]
    item, passage = fresh(30), fresh(40)
    odd = {900: None, 901: "", 902: " \n", 910: clean[0], 911: f"{clean[1]} end", 920: f"{fresh(20)} {item} {fresh(20)}",
           930: f"{fresh(30)} {passage}", 931: f"{fresh(30)} {passage} {fresh(30)}"}
    texts = {**dict(enumerate(clean)), **dict(enumerate(toxic, 300)), **odd, None: fresh(50)}
    rows = [(i, t, "en", "web", len(t or ""), 7, 0.5, "x") for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, text string, lang string, source string, n_chars long, "
                                 "n_words int, score double, `a.b` string")
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 300)) for i in [*range(0, 200, 2), *range(300, 360, 2)]],
                          "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    left, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, left, out).write.parquet(f"{out}/{name}")
        left = spark.read.parquet(f"{out}/{name}")
        if name != "tokens":
            assert left.schema.names == docs.schema.names
        kept[name] = [r.doc_id for r in left.select("doc_id").collect()]
    assert not {*range(300, 360)} & {*kept["toxicity"]}
    assert {*kept["toxicity"]} - {*kept["near_duplicates"]} == {910, 911}
    assert {*kept["repeated_passages"]} - {*kept["decontamination"]} == {920}
    assert {*kept["tokens"]} == {*range(200), 900, 901, 902, 930, 931, None} and kept["tokens"].count(5) == 3
    row = spark.read.parquet(f"{out}/decontamination").where("doc_id = 931").first()
    assert passage not in row.text and row.n_chars == len(row.text) and (row.n_words, row.score, row["a.b"]) == (7, 0.5, "x")
