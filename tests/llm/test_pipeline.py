"""The corpus pipeline's stages on a small made-up corpus with odd rows and clashing columns."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(21)
    own = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    line = "all rights reserved by the owners of this site"
    rows = [(k, own(60)) for k in range(30)]
    copied = own(150)
    rows += [(30, f"{own(80)}\n{line}"), (31, f"{copied}\n{line}"), (32, f"{copied} more\n{line}"), (33, None), (34, ""), (34, "")]
    rows = [(k, t, "en", None if k % 5 == 0 else "abc"[k % 3], len(t or ""), "kept", 7, 8) for k, t in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, toxicity string, copies int, n_lines int"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "recurring lines", "near-duplicates", "source mix"):
        before = docs
        docs = stages[name](spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.names == before.schema.names
        assert {(r.toxicity, r.copies, r.n_lines) for r in docs.collect()} == {("kept", 7, 8)}
        texts = {r.doc_id: r.text for r in docs.collect()}
        if name == "toxicity":
            assert docs.count() == len(rows)
        if name == "recurring lines":
            assert line in texts[30] and texts[31] == copied and texts[32] == f"{copied} more"
            assert all(r.n_chars == len(r.text or "") for r in docs.collect())
        if name == "near-duplicates":
            assert set(texts) == set(range(35)) - {32} and docs.count() == len(rows) - 1
    assert stages["source mix"](spark, docs.limit(0), str(tmp_path)).collect() == []
