"""Corpus operators on small made-up documents, against plain Python."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from scorewright.llm import decontamination, exact_dedup, language_id, mixing, ngram_join, repeated_strings, token_counts, toxicity, url_filter

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, size BIGINT, row BIGINT"


def _prose(seed, n):
    draw = random.Random(seed)
    return [draw.choice("alder birch cedar dune ember fjord grove heath isle juniper".split()) + str(draw.randrange(400)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, edited copies, a shared passage and odd rows."""
    base, passage = _prose(1, 300), _prose(2, 90)
    edited = [*base[:100], "changed", *base[101:]]
    return [
        (1, " ".join(base)), (2, "  ".join(base)), (3, " ".join(edited)), (4, " ".join(_prose(3, 120) + passage + _prose(4, 80))),
        (5, " ".join(_prose(5, 40) + passage + _prose(6, 150))), (6, ""), (7, None), (8, " \t\n"), (9, "one"), (10, "one"),
        (11, "echo " * 400), (12, "un été à la mer é" * 60), (13, " ".join(_prose(7, 200))), (13, " ".join(_prose(7, 200))),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2] if i % 5 else None, -1, 7) for i, t in texts], SCHEMA)


def test_exact_copies_equal_their_sql(spark, docs, texts):
    got = sorted(exact_dedup.exact_copies(docs).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", texts)
    assert [tuple(row) for row in got] == sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())
    assert sorted(exact_dedup.exact_copies(docs, capacity=2).collect()) == got
    split = exact_dedup.directory(spark.range(64).selectExpr("(id - 32) << 58 AS key"), capacity=20, max_depth=4).collect()
    assert len(split) == 16 and len({row.bucket for row in split}) == 4


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    assert sorted(rows) == sorted(mixing.mix(docs).collect())
    taken, target = Counter(), {}
    for row in rows:
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", dict(texts)[row.doc_id] or "")) and 0 <= row.taken <= 2 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert all(abs(taken[source] - target[source]) <= 1 for source in target)
    assert abs(sum(target.values()) - 1.5 * sum(row.size for row in rows)) < 1e-6


def test_similar_groups_equal_brute_force(docs, texts):
    sets = defaultdict(set)
    for i, text in texts:
        words = (text or "").split()
        sets[i] |= {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_repeated_strings_to_the_byte(docs, texts):
    length = repeated_strings.LENGTH
    bodies = [(i, (text or "").encode()) for i, text in texts]
    times = Counter(body[k : k + length] for _, body in bodies for k in range(len(body) - length + 1))
    expected = []
    for i, body in bodies:
        gone = {x for k in range(len(body) - length + 1) if times[body[k : k + length]] > 1 for x in range(k, k + length)}
        kept = bytes(c for k, c in enumerate(body) if k not in gone)
        expected.append((i, len(body), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeated_strings.without_repeats(docs).collect())) == sorted(expected)
    assert sorted(map(tuple, repeated_strings.without_repeats(docs, crowd=1).collect())) == sorted(expected)


def test_index_buckets_stay_within_their_capacity(spark, scratch):
    texts = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id % 1000) AS text")
    index, _ = exact_dedup.build_index(texts, f"{scratch}/index", capacity=100)
    sizes = [row["count"] for row in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 1000 and len(sizes) >= 10 and max(sizes) <= 100
    assert index.filter("group_size = 3 AND keep_id < 1000").count() == 1000


def test_long_texts_that_repeat_themselves(spark):
    """Ten million times one letter, and a line over and over that another text has once."""
    line = " ".join(_prose(50, 90))
    rows = [(1, "a" * 10_000_000), (2, (line + "\n") * 3000), (3, "before " + line + " after"), (4, "a" * 399)]
    found = repeated_strings.without_repeats(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {row.doc_id: row.n_bytes - row.n_removed for row in found} == {1: 0, 2: 0, 3: len("before  after"), 4: 399}


def test_short_texts_that_repeat_themselves(spark):
    """Texts under two lengths, made up of one short string over and over, and one cut off in it."""
    length = repeated_strings.LENGTH
    bodies = {k: (str(k) + "abcdefghijklmnopqrstuvwxyz" * 20)[:k] * (700 // k) + "." * (k % 3) for k in (1, 7, 60, 170, 299)}
    bodies |= {1000: "z" * length, 1001: "y" * (length + 1), 1002: " ".join(_prose(3, 100))[: length + 50]}
    expected = {}
    for i, body in bodies.items():
        times = Counter(body[k : k + length] for k in range(len(body) - length + 1))
        expected[i] = len({x for k in range(len(body) - length + 1) if times[body[k : k + length]] > 1 for x in range(k, k + length)})
    found = repeated_strings.without_repeats(spark.createDataFrame(list(bodies.items()), "doc_id BIGINT, text STRING")).collect()
    assert {row.doc_id: row.n_removed for row in found} == expected
    assert expected[1] == 700 and expected[1000] == 0 and expected[1001] == length + 1


def test_edited_items_are_found(spark, docs):
    item = _prose(1, 60)[20:60]
    for place in (5, 17, 30):
        item[place] = "other"
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(_prose(99, 40))), (3, None), (4, "")], "item_id INT, text STRING")
    found = docs.select("doc_id", decontamination.leaks(spark, items, "text").alias("leaks")).filter("size(leaks) > 0").collect()
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in found} == {1: [1], 2: [1], 3: [1]}


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    whole = {i: len(tokenizer.encode(text or "", add_special_tokens=False).ids) for i, text in texts}
    for drops_blanks in (False, True):
        assert all(row.n_tokens == whole[row.doc_id] for row in token_counts.token_counts(docs, path, drops_blanks=drops_blanks).collect())
    words = token_counts.WordCounts(tokenizer)
    for text in ("A\x1cb\x85c\u00a0D \u0301e\u0301\n\n<|endoftext|>x <|endoftext |> don't 'S ' s", "ΟΔΟΣ ΟΔΟΣ. İ ﬁ 12³\u2028\v\r\t漢字 \u1100\u1161 \u200b", " ", ""):
        assert words.of_text(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    for text in ("word's, été <|endoftext|> 12 x " * 300, "x" * 5000, "ab " * 50 + "y" * 900 + " z" * 400):
        assert token_counts.count_long(tokenizer, text, piece=200, overlap=20) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_models_learn_and_take_odd_rows(spark, docs):
    draw = random.Random(0)
    plain = {"en": "the harbour was quiet that morning", "fr": "le port était calme ce matin là"}
    rows = [(i, " ".join(draw.choices(plain[lang].split(), k=30)) + (" grobnak" * 3 if i % 4 == 0 else ""), lang, int(i % 4 == 0)) for i in range(400) for lang in ("en" if i % 3 else "fr",)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, toxic INT")
    model = language_id.fit(table.filter("doc_id < 300"))
    right = table.filter("doc_id >= 300").select("lang", language_id.predict(spark, model, "text").alias("g")).filter("lang = g.lang_pred")
    assert right.count() == 100
    odd = docs.select("doc_id", language_id.predict(spark, model, "text").alias("g")).collect()
    assert {row.doc_id for row in odd if row.g.lang_pred == "und"} == {6, 7, 8}
    judge = toxicity.fit(table.filter("doc_id < 300").drop("toxic"), table.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(table, judge).filter("doc_id >= 300").collect()
    assert all((row.toxicity >= 0.5) == bool(row.toxic) for row in scored)
    assert all(0 <= row.toxicity <= 1 for row in toxicity.with_toxicity(docs, judge).collect())


def test_toxic_words_of_common_letters_are_found(spark):
    """Made-up words: the toxic one has the letters of the ordinary ones, in a long text."""
    draw = random.Random(3)
    parts = ["re", "eux", "ent", "pa", "ou", "lle", "an", "tre"]
    texts = [[("".join(draw.choices(parts, k=4))) for _ in range(300)] for _ in range(400)]
    for i in range(0, 400, 8):
        texts[i][150] = "reeuxentpa" + draw.choice(parts) + draw.choice(parts)
    texts = [[word for k, word in enumerate(text) if not word.startswith("reeuxentpa") or (i % 8 == 0 and k == 150)] for i, text in enumerate(texts)]
    table = spark.createDataFrame([(i, " ".join(text), int(i % 8 == 0)) for i, text in enumerate(texts)], "doc_id BIGINT, text STRING, toxic INT")
    judge = toxicity.fit(table.filter("doc_id < 300").drop("toxic"), table.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(table, judge).filter("doc_id >= 300").collect()
    assert all((row.toxicity >= 0.5) == bool(row.toxic) for row in scored)


def test_url_rules_and_mined_verdicts(spark):
    """Nearly all labelled pages under org are blocked here, so a page no rule fits is too."""
    urls = [f"https://a{i}.example.org/es/{i}" for i in range(30)] + [f"http://b{i}.example.com/fr/{i}" for i in range(30)]
    odd = ["https://X.Example.ORG/en/17?q", "https://c.example.net/es/5", "https://c.example.net/fr/5", None, "no host", "http://a.org", "http://notexample.org/es/1"]
    rows = url_filter.judge_urls(spark.createDataFrame(enumerate(urls + odd), "page_id INT, url STRING")).collect()
    got = {row.page_id - 60: (row.host, row.path, row.rule, row.verdict) for row in rows if row.page_id >= 60}
    assert got == {
        0: ("x.example.org", "/en/17", "example.org/en/1", "block"), 1: ("c.example.net", "/es/5", None, "block"), 2: ("c.example.net", "/fr/5", None, "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("a.org", "", None, "block"), 6: ("notexample.org", "/es/1", "org/", "allow"),
    }
