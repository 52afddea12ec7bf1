"""Every stage of the corpus pipeline on small made-up tables, odd rows among them."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest
from rows import documents, odd_documents, prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with planted copies, insults (made-up words) and a benchmark passage, and the tables beside them."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(8)
    texts = [prose(rng, 80) for _ in range(120)]
    toxic = set(range(0, 120, 6))
    for i in toxic:
        texts[i] = " ".join(w if k % 6 else rng.choice(("zgrull", "vexwort", "krabnix")) for k, w in enumerate(texts[i].split()))
    passage = " ".join(prose(rng, 30).split())
    texts[7] += " " + passage
    texts[9] = texts[8] + " "
    documents(spark, texts).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, int(i in toxic)) for i in range(120)], "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder, toxic


def test_each_stage_takes_what_it_should(spark, tables):
    folder, toxic = tables
    docs = corpus_pipeline.jobs.table(spark, folder, "documents")

    def ids(rows):
        return {r.doc_id for r in rows.select("doc_id").collect()}

    every = ids(docs)
    clean = ids(corpus_pipeline.drop_toxic(spark, docs, folder))
    assert every - toxic <= clean and len(clean & toxic) <= 2
    assert every - ids(corpus_pipeline.drop_near_duplicates(spark, docs, folder)) == {9}
    assert every - ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)) == {7}


def test_all_stages_of_odd_rows(spark, tables):
    docs = odd_documents(spark)
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, tables[0])
            assert out.count() <= 4 * docs.count(), name
            if name != "token files":
                assert out.columns == docs.columns, name


def test_the_whole_run_ends_in_token_files(spark, tables):
    index = corpus_pipeline.run(spark, tables[0]).collect()
    assert index and {r.doc_id for r in index}.isdisjoint({7, 9})
    assert all(r.n_tokens > 1 for r in index)
