import random

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def save(spark, folder, rows, items):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item = prose(900, 20) + ". " + prose(901, 12) + "."
    texts = {i: prose(i) for i in range(300)}
    texts |= {400: texts[0], 401: texts[1] + " end", 402: prose(2000) + " " + item,  # an exact copy, a near copy, a leak
              403: None, 404: "", 405: "too short"}
    texts[299] += " write to made.up@mail.example today"  # made up for the test
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t or "")) for i, t in texts.items()]
    rows += [(500, prose(5000), None, None, None), (None, prose(5001), "en", "web", 1), rows[5]]
    save(spark, tmp_path, rows, [(1, item), (2, None), (None, "")])
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == COLUMNS, name
        left.append({r.doc_id for r in docs.collect()})
    clean = {*range(300), 500, None}
    assert left == [clean | {400, 401, 402}, clean | {402}, clean, clean]
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} == clean
    assert next(r for r in mixed if r.doc_id == 299).text.endswith("write to [EMAIL] today")


def test_empty_tables(spark, tmp_path):
    save(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
