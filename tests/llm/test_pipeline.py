"""What the stages of the corpus pipeline keep."""

from __future__ import annotations

import corpus_pipeline
from tarifflow.llm import decontamination


def test_near_copies_with_four_fifths_in_common_go(spark):
    words = [f"w{k}" for k in range(50)]
    changed = [*words[:25], "other", *words[26:]]  # 41 of 51 runs of five words are in both
    apart = [*changed[:10], "more", *changed[11:]]
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate((words, changed, [*apart[:40], "words", *apart[41:]]))], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, frame, "")
    assert sorted(r.doc_id for r in left.collect()) == [0, 2]


def test_the_benchmark_is_searched_with_directions_of_all_documents(spark, tmp_path, monkeypatch):
    fit, read = decontamination.latent_directions, []
    monkeypatch.setattr(decontamination, "latent_directions", lambda texts, idf: read.append(texts.count()) or fit(texts, idf))
    item = "which river runs through the old town of the made up country and its capital"
    docs = spark.range(7000).selectExpr("id doc_id", f"IF(id = 6999, '{item}', concat_ws(' ', transform(sequence(1, 20), k -> substr(sha(string(id * 20 + k)), 1, 5)))) text")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).where("doc_id >= 6990").count() == 9
    assert read == [7001]
