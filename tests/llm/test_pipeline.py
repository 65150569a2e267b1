"""The stages one after another over a small made-up corpus."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from petstar.llm import byte_bpe
from petstar.llm.queries import ranks_path


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    fresh = lambda n=120: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))
    passage, kept, copied = fresh(30), fresh(), fresh()
    rows = [(1, kept), (2, copied), (3, copied), (4, "too short"), (5, fresh(60) + " " + passage + " " + fresh(60)), (6, None), (7, fresh() + " mail someone@place.example now")]
    docs = spark.createDataFrame([(i, text, "en", f"src{i % 2}", len(text or "")) for i, text in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))

    held, left = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        before = held.columns
        held = stage(spark, held, str(tmp_path))
        left[name] = sorted(r.doc_id for r in held.collect())
        assert name == "encoding" or held.columns == before
    assert left == {"quality": [1, 2, 3, 5, 7], "near_duplicates": [1, 2, 5, 7], "decontamination": [1, 2, 7], "personal_data": [1, 2, 7], "encoding": [1, 2, 7]}

    token = {rank: data for data, rank in byte_bpe.read_ranks(ranks_path()).items()}
    texts = {r.doc_id: b"".join(token[i] for i in r.ids).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert texts[1] == kept and texts[2] == copied and texts[7].endswith(" mail <email> now")
