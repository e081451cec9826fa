"""The corpus pipeline from end to end, over documents made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from ridelake.llm import language


def test_stages_keep_clean_documents_and_clashing_columns(spark, scratch, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 60)
    rng = random.Random(9)
    words = {"en": ["the", "house", "stands", "near", "water", "and", "trees"], "de": ["das", "haus", "steht", "nahe", "wasser", "und", "baum"]}

    def prose(lang: str) -> str:
        return " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "en", "ly"]) + str(rng.randint(1, 99)) for _ in range(60)) + "."

    texts = [(prose(lang), lang) for lang in ("en", "de") for _ in range(40)]
    passage = prose("en") + " " + prose("en")
    texts += [(texts[0][0], "en"), (passage + prose("en"), "en"), (prose("en") + passage, "en"), (None, None), ("12 34 56", None), ("", "en")]
    rows = [(i, text, lang, f"s{i % 2}", len(text or ""), -7.0, "x") for i, (text, lang) in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch), "pipeline-test")
        assert docs.columns == schema.replace(",", "").split()[::2]
        assert {(r.score, r.lang_pred) for r in docs.select("score", "lang_pred").distinct().collect()} == {(-7.0, "x")}
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["language identification"]) == set(range(83))
    assert set(kept["near duplicates"]) == set(range(83)) - {80}
    cut = kept["repeated passages"]
    assert cut[81] == texts[81][0] and passage not in cut[82] and len(cut[82]) < len(texts[82][0])
    assert all(cut[i] == texts[i][0] for i in range(80))
    assert set(kept["source mix"]) <= set(cut)
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.count() == docs.count() and encoded.where("NOT round_trip").count() == 0
