"""The whole corpus pipeline on made-up documents with null, empty and repeated rows."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.test_corpus import WORDS

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_odd_rows_go_through_and_copies_do_not(spark, tmp_path):
    rng = random.Random(9)
    prose = [" ".join(rng.choice(WORDS) + rng.choice("abcdefgh") * rng.randrange(3) for _ in range(120)) for _ in range(12)]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(prose)]
    rows += [(100, prose[0], "en", "web", 1), (101, None, None, None, None), (102, "", "en", "web", 0), (None, prose[1], None, None, None), rows[2], rows[2]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(6)] + [(None, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(row.text for row in docs.collect()) == sorted(prose)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and all(row.decoded_equal for row in found) and {row.doc_id for row in found} <= set(range(12)) | {100, None}
