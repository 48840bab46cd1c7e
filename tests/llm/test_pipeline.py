"""The corpus pipeline stores what each stage returns. The documents are made up."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_reads_the_stored_result_of_the_one_before(spark, tmp_path, monkeypatch):
    spark.range(20).selectExpr("id AS doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    read = []

    def halve(spark, docs, data_dir):
        read.append(docs.inputFiles()[0])
        return docs.where("doc_id % 2 = 0").selectExpr("doc_id DIV 2 AS doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first half", halve), ("second half", halve)])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r["doc_id"] for r in result.collect()) == [0, 1, 2, 3, 4]
    assert "/documents.parquet/" in read[0] and "/first_half/" in read[1] and "/second_half/" in result.inputFiles()[0]
