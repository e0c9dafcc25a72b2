"""The stages of the corpus pipeline on a small made-up corpus with every case planted."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(8)

    def text(n: int) -> str:
        return " ".join("".join(rng.choices(["ba", "ke", "li", "mo", "nu"], k=3)) for _ in range(n))

    item = text(40)
    rows = [(i, text(60), "en", f"s{i % 3}") for i in range(200)]
    rows += [(200 + i, text(30) + " grobian " + text(9), "en", "s0") for i in range(100)]  # the made-up insult
    rows += [(300, rows[5][1], "en", "s1"), (301, text(20) + " " + item, "en", "s1"), (302, text(30) + " jo@mail.org", "en", "s2")]
    rows += [(None, None, None, None), (303, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").selectExpr(
        "*", "CAST(length(text) AS bigint) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(200 <= i < 300)) for i in range(0, 300) if i % 4]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept, docs = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns[: len(docs.columns)] == docs.columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id: r for r in docs.collect()}
    clean = set(range(200))
    assert set(kept["toxicity"]) == clean | {300, 301, 302, 303, None}
    assert set(kept["near_duplicates"]) == clean | {301, 302, 303}
    assert set(kept["decontamination"]) == clean | {302, 303}
    assert kept["personal_data"][302].text.endswith(" <email>")
    assert kept["personal_data"][7] == kept["toxicity"][7]
    assert set(kept["mixing"]) <= clean | {302}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["mixing"])
