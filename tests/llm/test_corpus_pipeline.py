import corpus_pipeline


def test_each_stage_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    prose = lambda k: " ".join(f"word{(i * i + k * 7919) % 9973}" for i in range(120))
    item = prose(50)
    rows = [(0, prose(1), "en"), (1, prose(1), "en"), (2, prose(2) + "\n" + prose(3), "en"), (3, prose(3) + " " + prose(4), None),
            (4, item + " and little else", "en"), (5, "123 ... 456", "en"), (6, None, "en"), (7, prose(5), "en"), (7, prose(5), "en")]
    docs = spark.createDataFrame([(i, t, lang, "a", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        rows = after.collect()
        kept[name] = sorted(r.doc_id for r in rows)
        docs = spark.createDataFrame(rows, docs.schema)
    assert kept == {"language identification": [0, 1, 2, 3, 4, 7, 7], "near-duplicate removal": [0, 2, 3, 4, 7],
                    "repeated-passage removal": [0, 2, 3, 4, 7], "benchmark decontamination": [0, 2, 3, 7]}
    texts = {r.doc_id: r.text for r in rows}
    assert texts[3].strip() == prose(4) and texts[2] == prose(2) + "\n" + prose(3)
    final = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert final == texts


def test_contaminated_rows_go_by_their_text_not_their_id(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(40))
    rows = [(None, item), (None, "clean without id"), (1, item), (1, "clean with the same id"), (2, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {r for r in rows if r[1] != item}


def test_source_characters_ids_and_columns_survive(spark, tmp_path):
    """Made-up rows: a replacement character in the source, a cut inside a character, two texts under one id, columns named like the operators' own."""
    prose = lambda k: " ".join(f"word{(i * i + k * 7919) % 9973}" for i in range(60))
    rows = [(1, prose(1)), (3, prose(1)), (3, "� own text � " + prose(2)), (4, "ñ" * 100), (5, "x�é" + "ñ" * 100 + "é�"), (None, prose(4))]
    names = ["score", "lang_pred", "spans", "kept", "place", "tag", "items", "n_words", "row", "other_columns", "n hit"]
    docs = spark.createDataFrame([(i, t, "en", *range(len(names))) for i, t in rows], ["doc_id", "text", "lang", *names])
    spark.createDataFrame([(1, prose(9))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        rows = after.collect()
        assert all(tuple(r)[3:] == tuple(range(len(names))) for r in rows)
        docs = spark.createDataFrame(rows, docs.schema)
    # The last "é" begins with the same byte as "ñ", so the repeat ends inside it.
    assert {(r.doc_id, r.text) for r in rows} == {
        (1, prose(1)), (3, "� own text � " + prose(2)), (4, "ñ"), (5, "x�é�"), (None, prose(4))}
