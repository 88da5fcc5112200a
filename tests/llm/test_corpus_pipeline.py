"""The whole pipeline on a few documents made up for this test, with columns named like its own."""

import random

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(n))


def test_every_stage_takes_effect_and_foreign_columns_stay(spark, tmp_path):
    rng = random.Random(4)
    texts = {i: prose(rng, 120) for i in range(40)}
    passage = prose(rng, 40)
    texts[40] = "too short"
    texts[41] = texts[3] + " end"
    texts[42] = prose(rng, 60) + " " + passage + " " + prose(rng, 60)
    texts[43] = prose(rng, 60) + " write to jane.roe@example.com today " + prose(rng, 60)
    texts[44] = None
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "own copy", i, "rules") for i, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, copy string, _new long, _RULES string"),
        "labels": ([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, passage)], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == tables["documents"][1].replace(",", "").split()[::2]
        kept.append({r.doc_id: r for r in docs.collect()})
    assert kept[0].keys() == texts.keys() - {40, 44}
    assert kept[1].keys() == kept[0].keys() - {41} and kept[2].keys() == kept[1].keys() - {42}
    assert kept[3].keys() == kept[2].keys()
    assert "jane.roe" not in kept[3][43].text and kept[3][43].n_chars == len(kept[3][43].text)
    assert all(r.text == texts[i] for i, r in kept[3].items() if i != 43)
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copy_"]
    out = mixed.collect()
    assert {r.doc_id for r in out} <= kept[3].keys() and len({(r.doc_id, r.copy_) for r in out}) == len(out) > 30
    assert all((r.copy, r._new, r._RULES) == ("own copy", r.doc_id, "rules") for r in out)
