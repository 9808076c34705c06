"""Term audits, vector codes and similar vectors against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import similar_vectors, source_divergence, vector_codes

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _divergence(rows) -> set:
    """All groups and all kept terms, one by one."""
    having, uses = defaultdict(set), defaultdict(Counter)
    for doc, text, lang, source in rows:
        lang, source = lang or "", source or ""
        uses[lang, source] += Counter()
        for term in map(_lower, TERM.findall(text or "")):
            having[lang, term].add(doc)
            uses[lang, source][term] += 1
    kept = defaultdict(list)
    for (lang, term), docs in having.items():
        if len(docs) >= 10:
            kept[lang].append(term)

    def shares(lang, count):
        total = sum(count[t] for t in kept[lang]) + 2 * len(kept[lang])
        return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept[lang]}

    def ranked(lang, source, part, found):
        for rank, (value, _, item) in enumerate(sorted(found), 1):
            if part == "pair" or rank <= 10:
                yield lang, source, part, item, -value, rank

    p = {g: shares(g[0], c) for g, c in uses.items()}
    out = set()
    for lang, source in uses:
        own = p[lang, source]
        every = shares(lang, sum((c for g, c in uses.items() if g[0] == lang), Counter()))
        out |= set(ranked(lang, source, "pair", [
            (-sum((own[t] - q[t]) ** 2 // (own[t] + q[t]) for t in kept[lang]), s.encode(), s)
            for (other, s), q in p.items() if other == lang and s != source]))
        out |= set(ranked(lang, source, "term", [
            (-((own[t] - every[t]) ** 2 // (own[t] + every[t])), t.encode(), t)
            for t in kept[lang] if uses[lang, source][t] and own[t] > every[t]]))
    return out


def test_source_divergence_matches_all_terms(spark):
    rng = random.Random(3)
    words = ["Tea", "tea,", "it's", "été", "ÉTÉ", "x\x01y", "42", "(north)", "north", " pad"]
    words += ["w" + "abcdefgh"[i % 8] * (i // 8 + 1) for i in range(60)]
    rows = [(i, " ".join(rng.choices(words[:rng.randint(5, 70)], k=rng.randint(1, 60))),
             rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", None]))
            for i in range(150)]
    rows += [(200, None, "fr", "a"), (201, "", "fr", "b"), (202, "only once", "es", "a"),
             (203, "tea\n" * 5_000, "en", "a"), rows[0], rows[0]]
    rows += [(300 + i, "solo." if i % 2 else "solo", "it", None) for i in range(10)]
    schema = "doc_id long, text string, lang string, source string, n long, term string, many int"
    documents = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], schema).repartition(4)
    got = [tuple(r) for r in source_divergence.source_divergence(documents).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _divergence(rows)
    assert source_divergence.source_divergence(documents.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: clusters, copies, and rows that cannot take part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(700):
        v = centres[i % 12] + rng.normal(size=8) * (0.05 if i % 3 else 0.6)
        rows.append((i, [float(x) for x in v.astype(np.float32)], i % 4 or None))
    rows += [(1000 + i, rows[5][1], 9) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    return rows + [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [1.0, None] * 4, 2),
                   (2003, [nan] * 8, 3), (2004, [inf] * 8, None)]


def _frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 5) for r in rows],
                                 "vec_id long, embedding array<float>, label int, code string, "
                                 "bucket int").repartition(3)


def _finite(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def test_vector_codes_match_plain_rounds(spark, vectors):
    rows = sorted((r for r in vectors if _finite(r[1])), key=lambda r: r[0])
    numbers = np.floor(np.array([r[1] for r in rows], np.float64) * 1024).astype(np.int64)
    parts = np.split(numbers, 4, axis=1)
    books = [p[:256].copy() for p in parts]

    def nearest():
        for p, book in zip(parts, books, strict=True):
            distance = ((p[:, None] - book) ** 2).sum(2)
            yield distance.argmin(1), distance.min(1)

    for _ in range(4):
        for (index, _), p, book in zip(list(nearest()), parts, books, strict=True):
            for entry in np.unique(index):
                book[entry] = p[index == entry].sum(0) // (index == entry).sum()
    found = list(nearest())
    want = {r[0]: ("".join(f"{index[i]:02x}" for index, _ in found),
                   int(sum(d[i] for _, d in found)), r[2]) for i, r in enumerate(rows)}
    codes, got_books = vector_codes.compress_vectors(_frame(spark, vectors))
    assert {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()} == want
    numbers = ",".join(str(x) for book in books for x in book.reshape(-1))
    assert vector_codes.codebooks_digest(got_books) == hashlib.sha256(numbers.encode()).hexdigest()


def test_vector_codes_of_odd_tables(spark, vectors):
    codes, books = vector_codes.compress_vectors(_frame(spark, vectors).limit(0))
    assert codes.count() == 0 and books == []
    # lengths that differ and do not divide by four; one component far out of range
    rows = [(1, [1.0], 1), (2, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (3, [], 1), (4, [3e38], 1), (4, [1.0], 1)]
    got = {(r.vec_id, r.error) for r in vector_codes.compress_vectors(_frame(spark, rows))[0].collect()}
    assert got == {(1, 0), (2, 0), (3, 0), (4, 0)}


def test_nearest_entries_with_ties():
    rng = np.random.default_rng(6)
    parts = rng.integers(-3, 4, (900, 3)).astype(float)
    entries = rng.integers(-3, 4, (70, 3)).astype(float)
    distance = ((parts[:, None] - entries) ** 2).sum(2)
    index, least = vector_codes.nearest_entries(parts, entries)
    assert (index == distance.argmin(1)).all() and (least == distance.min(1)).all()


def test_similar_vectors_match_all_pairs(spark, vectors, monkeypatch):
    usable = [r for r in vectors if _finite(r[1]) and any(r[1])]
    x = np.array([r[1] for r in usable], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    least = np.array([r[0] for r in usable])
    while True:
        reached = np.minimum(least, np.where(near, least, 1 << 40).min(1))
        if (reached == least).all():
            break
        least = reached
    want = {r[0]: (0, r[0], True) for r in vectors}
    want |= {r[0]: (int(near[i].sum()), int(least[i]), bool(least[i] == r[0]))
             for i, r in enumerate(usable)}
    monkeypatch.setattr(similar_vectors, "BLOCK", 100)  # splits the larger buckets
    got = similar_vectors.similar_vectors(_frame(spark, vectors), miss=1e-9)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == want
    assert similar_vectors.similar_vectors(_frame(spark, vectors).limit(0)).count() == 0


def test_similar_vectors_without_id(spark):
    rows = [(None, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [2.0, 4.0, 0.0], 1), (3, [-1.0], 1)]
    got = {tuple(r) for r in similar_vectors.similar_vectors(_frame(spark, rows), miss=1e-9).collect()}
    assert got == {(None, 0, None, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)}
