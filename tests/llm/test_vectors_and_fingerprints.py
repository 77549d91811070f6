"""Vector codes, whitening and fingerprint groups on small made-up tables, against plain Python."""

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash

from scorewright.llm import simhash, vector_codes, whitening


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors with repeats, ties, odd values and a column that clashes with a result."""
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 0.2) * (1 + k % 5) for k in range(16)], draw.choice([1, 2, None]), -1) for i in range(300)]
    rows += [(400 + i, rows[i % 7][1], 2, -1) for i in range(40)]
    rows += [(500, None, 1, -1), (501, [math.nan] * 16, 1, -1), (502, [None] * 16, 1, -1), (503, [math.inf] + [0.0] * 15, 1, -1), (504, [], 1, -1)]
    return spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, error BIGINT")


def _kept(vectors):
    rows = [row for row in vectors.collect() if row.embedding and all(x is not None and math.isfinite(x) for x in row.embedding)]
    return sorted(rows, key=lambda row: row.vec_id)


def _plain_codes(rows, n_parts=8, n_entries=16):
    """Codebooks, codes and errors with Python's own whole numbers and plain distances."""
    parts = []
    for row in rows:
        whole = [math.floor(4096 * x) for x in row.embedding]
        width = len(whole) // n_parts
        parts.append([tuple(whole[p * width : (p + 1) * width]) for p in range(n_parts)])
    books = [[part[p] for part in parts[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), at) for at, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for part in parts:
                members[nearest(part[p], book)[1]].append(part[p])
            books[p] = [tuple(sum(column) // len(group) for column in zip(*group, strict=True)) if group else old for group, old in zip(members, book, strict=True)]
    found = {}
    for row, part in zip(rows, parts, strict=True):
        best = [nearest(part[p], books[p]) for p in range(n_parts)]
        found[row.vec_id] = ("".join(f"{at:02x}" for _, at in best), sum(distance for distance, _ in best))
    return found, hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def test_codes_equal_plain_distances(vectors):
    parts, width = vector_codes.transformed_parts(vectors)
    books = vector_codes.fit(parts, width)
    expected, digest = _plain_codes(_kept(vectors))
    assert {row.vec_id: (row.code, row.error) for row in vector_codes.encode(parts, books).collect()} == expected
    assert books.sha256() == digest


def test_codes_of_a_label_add_up(spark, vectors, scratch):
    vectors.write.parquet(f"{scratch}/embeddings.parquet")
    labels = {row.vec_id: row.label for row in vectors.collect()}
    rows = vector_codes.embedding_codes(spark, scratch).collect()
    for label in (1, 2, None):
        of_label = [row for row in rows if labels[row.vec_id] == label]
        assert {row.label_error for row in of_label} == {sum(row.error for row in of_label)}


def test_transform_keeps_distances_and_sorts_by_sign_changes():
    for size in (1, 2, 8, 32):
        signs = vector_codes.walsh(size)
        assert (signs @ signs.T == size * np.eye(size)).all()
        assert np.count_nonzero(np.diff(signs, axis=1), axis=1).tolist() == list(range(size))


@pytest.mark.parametrize("length", [3, 20])
def test_lengths_that_parts_do_not_divide(spark, length):
    rows = spark.createDataFrame([(i, [float(i % 3)] * length, 1) for i in range(9)], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    parts, width = vector_codes.transformed_parts(rows)
    codes = vector_codes.encode(parts, vector_codes.fit(parts, width)).collect()
    assert {row.error for row in codes} == {0} and len({row.code for row in codes}) == 3


def test_whitening_equals_a_full_decomposition(vectors):
    rows = _kept(vectors)
    whole = {row.vec_id: np.floor(256 * np.array(row.embedding)) for row in rows}
    distinct = np.unique(np.stack(list(whole.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = whitening.whitened(vectors).collect()
    assert len(got) == 4 * len(rows)
    for row in got:
        x, at = whole[row.vec_id], -row.component
        assert (row.n, row.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert abs(row.whitened) == pytest.approx(abs((x - sums / n) @ directions[:, at] / math.sqrt(variances[at])), abs=1e-9)
        assert row.explained == pytest.approx(variances[at] / variances.sum(), rel=1e-10) and row.identity_error < 1e-9


def test_whitening_without_variation(spark):
    kind = "vec_id BIGINT, embedding ARRAY<FLOAT>"
    for rows in ([], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        assert whitening.whitened(spark.createDataFrame(rows, kind)).count() == 0
    assert whitening.whitened(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 2.0])], kind)).count() == 2


def test_eigenpairs_with_close_and_equal_values():
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((30, 30)))
    for top in ([9, 8, 7, 6, 5], [9, 9, 9, 9, 9], [9, 5, 5, 5, 5], [1e6, 2, 1 + 1e-6, 1, 1]):
        values = np.array([*top, *np.linspace(0.9, 0, 25)])
        symmetric = (turn * values) @ turn.T
        symmetric = (symmetric + symmetric.T) / 2
        found, vectors = whitening.largest_eigenpairs(symmetric, 4)
        assert found == pytest.approx(top[:4], rel=1e-8)
        assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-12
        assert whitening.count_above(symmetric, 0.95) == 5


WORDS = [f"word{i}" for i in range(500)]


@pytest.fixture(scope="module")
def texts():
    """Made-up prose: several versions of each text with a few words changed, and odd rows."""
    draw, rows = random.Random(3), []
    for group in range(25):
        base = draw.choices(WORDS, k=400)
        for _ in range(8):
            version = list(base)
            for _ in range(draw.randrange(12)):
                version[draw.randrange(400)] = draw.choice(WORDS)
            rows.append((1000 - len(rows), " ".join(version)))
    return [*rows, (1, None), (2, ""), (3, " \t\r\n"), (4, "One two"), (5, "one\vTWO"), (6, "é É ſ"), (7, " ".join(WORDS * 2)), (7, "one two")]


def _print_of(text, width):
    raw = (text or "").encode()
    lowered = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in raw)
    words = [word for word in lowered.translate(bytes(32 if 9 <= byte <= 13 else byte for byte in range(256))).split(b" ") if word]
    runs = [words[i : i + width] for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_fingerprint_groups_equal_all_comparisons(spark, texts):
    prints = [(doc_id, _print_of(text, 4)) for doc_id, text in texts]
    label = {value: value for _, value in prints}
    for a in label:
        for b in list(label):
            if (a ^ b).bit_count() <= 4 and label[a] != label[b]:
                old, new = label[a], label[b]
                label = {value: new if found == old else found for value, found in label.items()}
    smallest = {}
    for doc_id, value in prints:
        smallest[label[value]] = min(doc_id, smallest.get(label[value], doc_id))
    assert len(smallest) < len(set(label))
    docs = spark.createDataFrame([(doc_id, text, 0) for doc_id, text in texts], "doc_id BIGINT, text STRING, print INT")
    got = simhash.fingerprint_groups(docs, width=4).collect()
    assert sorted((row.doc_id, row.print % (1 << 64), row.component_id) for row in got) == sorted((doc_id, value, smallest[label[value]]) for doc_id, value in prints)


def test_close_pairs_are_connected_wherever_their_bits_differ(spark):
    """Chains of numbers, each four bits from the one before."""
    draw, chains = random.Random(9), []
    for _ in range(60):
        chain = [draw.getrandbits(64)]
        for _ in range(5):
            chain.append(chain[-1] ^ sum(1 << bit for bit in draw.sample(range(64), 4)))
        chains.append([value - (1 << 64) if value >> 63 else value for value in chain])
    prints = spark.createDataFrame([(value,) for chain in chains for value in chain], "print BIGINT")
    found = {row.node: row.component for row in simhash.components(simhash.close_links(prints)).collect()}
    assert all({found[value] for value in chain} == {min(chain)} for chain in chains)


@pytest.mark.parametrize("chains, anew", [(10, 1), (40, 34)])
def test_only_large_groups_are_listed_anew(spark, monkeypatch, chains, anew):
    """Chains of three numbers with one upper half, so all of them are listed under it."""
    draw, listed, materialize = random.Random(4), [], simhash.materialize
    monkeypatch.setattr(simhash, "materialize", lambda df: listed.append(materialize(df)) or listed[-1])
    values = []
    for _ in range(chains):
        values.append([draw.getrandbits(32)])
        for _ in range(2):
            values[-1].append(values[-1][-1] ^ sum(1 << bit for bit in draw.sample(range(32), 4)))
    prints = spark.createDataFrame([(value,) for chain in values for value in chain], "print BIGINT")
    found = {row.node: row.component for row in simhash.components(simhash.close_links(prints)).collect()}
    assert all({found[value] for value in chain} == {min(chain)} for chain in values)
    again = next(df for df in listed if "part" in df.columns).filter("key = 0")
    assert again.count() == 3 * chains * anew


def test_long_texts_come_in_blocks(monkeypatch):
    text = " ".join(random.Random(2).choices(WORDS, k=3000)) + "  \n"
    whole = simhash.fingerprint(text.encode(), 4)
    monkeypatch.setattr(simhash, "BLOCK", 100)
    assert simhash.fingerprint(text.encode(), 4) == whole == _print_of(text, 4)
    monkeypatch.setattr(simhash, "BLOCK", 2)
    assert [simhash.fingerprint(text, 4) for text in (b"a b c", b"a b c d", b"")] == [_print_of(text, 4) for text in ("a b c", "a b c d", "")]


def test_no_rows(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0
    parts, width = vector_codes.transformed_parts(spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"))
    assert vector_codes.encode(parts, vector_codes.fit(parts, width)).count() == 0
