"""The whole pipeline over a small folder of tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    vocabulary = [f"{a}{b}" for a in ("lor", "em", "ip", "sum", "dol", "sit", "am", "con") for b in ("a", "en", "is", "or", "ut", "il", "es")]

    def prose(seed):
        rng = random.Random(seed)
        return "\n".join(" ".join(rng.choices(vocabulary, k=30)) for _ in range(4))

    texts = [prose(i) for i in range(120)]
    item = " ".join(random.Random("item").choices(vocabulary, k=20))
    junk = ["$$$ ".join(random.Random(i).choices(vocabulary, k=120)) for i in range(40)]
    repeated = f"{texts[3]}\n{prose('own')}"
    texts += [*junk, texts[5], repeated, f"{prose('around')} {item} {prose('behind')}", None, ""]
    copy, partly, leaked = 160, 161, 162
    rows = [(i, text, "en", "made-up", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(0, 160, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {r["doc_id"] for r in packed}
    assert set(range(120)) | {partly} <= kept
    assert not kept & {*range(120, 160), copy, leaked}
    tokens = {r["doc_id"]: r["length"] for r in packed}
    # Its first four lines are those of another document.
    assert tokens[partly] < 1.5 * tokens[3]
