"""The whole pipeline on a small made-up corpus, and language scores of short texts."""

import random

import corpus_pipeline
from scorewright.llm import language_id

WORDS = [f"{a}{b}{c}" for a in ("al", "be", "co", "du", "el") for b in ("ran", "mid", "sol", "tek") for c in ("a", "or", "is", "um", "en")]


def _prose(draw, n):
    return [draw.choice(WORDS) for _ in range(n)]


def test_pipeline_drops_what_its_stages_find(spark, scratch):
    draw = random.Random(4)
    rows = [(i, " ".join(_prose(draw, 150))) for i in range(200)]
    toxic = [(i, " ".join(_prose(draw, 70) + ["vexgrothnak", "zurgvexx"] * 4 + _prose(draw, 70))) for i in range(200, 300)]
    item = _prose(draw, 60)
    near = rows[7][1].split()
    near[75] = "changed"
    odd = [(400, rows[3][1]), (401, rows[3][1].replace(" ", "\n")), (402, " ".join(near)), (403, " ".join(_prose(draw, 40) + item + _prose(draw, 40))), (404, None), (405, "")]
    docs = [(doc_id, text, "en", "ab"[doc_id % 2], 0) for doc_id, text in rows + toxic + odd]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT").write.parquet(f"{scratch}/documents.parquet")
    labels = [(doc_id, 1, int(200 <= doc_id < 300)) for doc_id, *_ in docs if doc_id % 10]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")

    kept, stages = {doc_id for doc_id, *_ in docs}, {}
    table = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, table, scratch).write.parquet(f"{scratch}/{name}")
        table = spark.read.parquet(f"{scratch}/{name}")
        left = [row.doc_id for row in table.select("doc_id").collect()]
        stages[name], kept = kept - set(left), set(left)
        assert len(left) == len(kept), f"{name} repeats documents"
    assert stages["toxicity"] == set(range(200, 300))
    assert stages["exact dedup"] == {400, 401, 405}
    assert stages["near dedup"] == {402}
    assert stages["decontamination"] == {403}


def test_stages_keep_one_row_of_each_group(spark, scratch):
    """Made-up rows that repeat an id, have none, or bring columns that stages use themselves."""
    draw = random.Random(6)
    one, two, three = (_prose(draw, 120) for _ in range(3))
    near = [*two[:60], "changed", *two[61:]]
    rows = [(1, one), (1, one), (None, one), (2, two), (None, near), (None, three), (None, three), (3, near), (None, [])]
    docs = spark.createDataFrame([(i, " ".join(words), "a", 5, "x") for i, words in rows], "doc_id BIGINT, text STRING, source STRING, size BIGINT, kept STRING")
    exact = corpus_pipeline.without_copies(spark, docs, scratch)
    assert exact.columns == docs.columns
    left = sorted((row.doc_id or 0, row.text) for row in exact.collect())
    assert left == sorted([(1, " ".join(one)), (2, " ".join(two)), (3, " ".join(near)), (0, " ".join(three)), (0, "")])
    apart = corpus_pipeline.without_near_copies(spark, exact, scratch)
    assert sorted((row.doc_id or 0, row.text) for row in apart.collect()) == sorted([(1, " ".join(one)), (2, " ".join(two)), (0, " ".join(three)), (0, "")])
    assert all(row.taken <= 2 * 120 for row in corpus_pipeline.mixed(spark, apart, scratch).collect())


def test_a_single_letter_is_no_reliable_sign_of_a_language(spark):
    """Two made-up languages with the same syllables, each used more often by one of them."""
    draw, syllables = random.Random(8), ["ka", "lo", "mi", "te", "on", "el"]
    often = {"aa": [5, 5, 5, 1, 1, 1], "bb": [1, 1, 1, 5, 5, 5]}
    texts = [(i, " ".join("".join(draw.choices(syllables, often[lang], k=3)) for _ in range(80)), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    model = language_id.fit(spark.createDataFrame(texts, "doc_id BIGINT, text STRING, lang STRING"))
    short = spark.createDataFrame([("k",), ("kalomi lolomi mikalo lokami kamilo mimika lomika",)], "text STRING")
    letter, words = (row.guess for row in short.select(language_id.predict(spark, model, "text").alias("guess")).collect())
    assert letter.score < 0.9 < words.score and not letter.reliable and (words.lang_pred, words.reliable) == ("aa", True)
