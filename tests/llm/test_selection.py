"""Filter audit, hard negatives and text quality against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from infraflow.llm import filter_audit, hard_negatives, quality

DOC = "doc_id long, text string, source string, part string, mask int, label int"
MARK = "doc_id long, quality int, toxic int"


def invented(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


def plain_measures(text: str) -> list[int]:
    words = text.encode().split()
    return [len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text))]


def test_text_measures():
    rng = random.Random(1)
    texts = ["", " ", "\n\t\x0b\x0c\r ", "a", " a ", "É ß x\x1cy ###\x00", "zwei Worte 日本語のテキスト", "Ab " * 3000, "x" * 70_000, "A|B C&D",
             "\x7f\x80 \x85", "same same Same"]
    texts += [invented(rng, rng.randint(0, 300), "abA#é \n") for _ in range(300)]
    assert filter_audit.measures([t.encode() for t in texts]).tolist() == [plain_measures(t) for t in texts]
    assert filter_audit.measures([]).shape == (0, 5)


def test_equal_hashes_are_told_apart(monkeypatch):
    """With every hash equal only the comparison of bytes keeps words apart."""
    monkeypatch.setattr(filter_audit.SpanTable, "hashes", lambda self, start, end: np.zeros(len(start), np.uint64))
    assert filter_audit.measures([b"aa ab aa b ab", b"ab c c"])[:, 1].tolist() == [3, 2]


def audit_by_replay(docs: list[tuple], marks: dict[int, tuple[int, int]]) -> dict[tuple, tuple]:
    """Apply the filters one after the other, for every order."""
    first: dict[str, int] = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    rows = []
    for i, text, source in docs:
        words, distinct, capitals, points, symbols = plain_measures(text or "")
        fails = {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * points, "D": symbols > 0,
                 "E": i is not None and first[text or ""] < i}
        rows.append((source or "", {f for f in fails if fails[f]}, *marks.get(i, (0, 0))))
    out, by_filter = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = rows
        for step, f in enumerate(order, 1):
            removed, kept = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
            for part in {r[0] for r in rows}:
                own = [r for r in removed if r[0] == part]
                by_filter[part, f] += len(own)
                out[part, order, step] = (
                    sum(r[0] == part for r in kept), len(own), sum(r[0] == part and f in r[1] for r in rows) - len(own),
                    sum(r[0] == part and r[1] == {f} for r in rows), sum(r[2] for r in own), sum(r[3] for r in own))
            left = kept
    return {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_interactions(spark):
    rng = random.Random(2)
    texts = [invented(rng, rng.choice([50, 199, 200, 260]), rng.choice(["abcdefgh", "ab", "abcdefghA", "abcdefg#"])) for _ in range(40)]
    docs = [(rng.randint(0, 80), rng.choice([*texts, None, "", texts[0]]), rng.choice(["x", "y", None, ""])) for _ in range(150)]
    docs += [(None, texts[0], "x"), (None, None, None), docs[0], docs[0]]
    marks = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 80, 2)}
    table = spark.createDataFrame([(*d, "clash", 5, 7) for d in docs], DOC).repartition(4)
    labels = [(i, *m) for i, m in marks.items()] + [(0, *marks[0]), (None, 1, 1), (1, None, None)]
    got = filter_audit.filter_interactions(table, spark.createDataFrame(labels, MARK)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == audit_by_replay(docs, marks) and len(got) == 600 * len({r.part for r in got})
    assert filter_audit.filter_interactions(table.limit(0), spark.createDataFrame(labels, MARK)).count() == 0


def negatives_by_search(rows: list[tuple[int, list[float], int]], every: int) -> set[tuple]:
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = set()
    for a, u, label in rows:
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(u, v)), i, other) for i, v, other in rows if i != a)
            for s, p, _ in [r for r in scored if r[2] == label][:5]:
                fits = [(n, t) for t, n, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
                out |= {(a, p, k + 1, n, -s, -t) for k, (n, t) in enumerate(fits)}
    return out


@pytest.mark.parametrize("stretch", [1.0, 3e5])
def test_hard_negatives(spark, stretch):
    """A third of the rows are near copies; blocks are so small that anchors visit many; scores may need all bits of a long."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 6)) * rng.choice([0.1, 1, 3], size=(900, 1)) * stretch
    vectors[:300] = vectors[0] + rng.normal(size=(300, 6)) * 0.01 * stretch
    vectors[300:320] = vectors[300]
    vectors[330] = 0
    rows = [(int(i) * 3, [float(x) for x in v], int(rng.integers(4))) for i, v in enumerate(vectors)]
    rng.shuffle(odd := [(1, None, 1), (4, [1.0, None], 1), (7, [math.nan] * 6, 1), (10, [math.inf] * 6, 1), (13, [1.0] * 6, None), (None, [1.0] * 6, 1)])
    table = spark.createDataFrame([(*r, 0, "clash") for r in [*rows, *odd, rows[5], rows[0]]],
                                  "vec_id long, embedding array<double>, label int, anchor int, vector string").repartition(5)
    found = hard_negatives.hard_negatives(table, table.vec_id % 30 == 0, block_rows=50)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == negatives_by_search(rows, 30)
    assert hard_negatives.hard_negatives(table.limit(0), table.vec_id % 30 == 0).count() == 0


def test_score_bounds_hold():
    rng = np.random.default_rng(5)
    rows, anchors, directions = rng.normal(size=(400, 5)) * 50, rng.normal(size=(40, 5)) * 50, rng.normal(size=(7, 5))
    rows[:40] = np.round(anchors * 2)
    rows[40:80] = -anchors

    def measured(x):
        norm = np.sqrt((x * x).sum(axis=1))
        return norm, np.arccos(np.clip(x / norm[:, None] @ (directions / np.sqrt((directions ** 2).sum(axis=1))[:, None]).T, -1, 1))

    for size in (1, 9):
        starts = np.arange(0, len(rows), size)
        low, high = hard_negatives.score_bounds(*measured(anchors), *hard_negatives.group_bounds(*measured(rows), starts))
        scores = anchors @ rows.T
        assert (low <= np.minimum.reduceat(scores, starts, axis=1)).all() and (high >= np.maximum.reduceat(scores, starts, axis=1)).all()


def test_quality(spark):
    """Held-out texts of both kinds are told apart, whatever their length."""
    rng = random.Random(6)
    rows = [(i, invented(rng, rng.choice([30, 80, 4000 if i % 50 == 0 else 100]), "aeioun" if i % 3 else "xyz%&"), "x", "y", 0, 9)
            for i in range(500)]
    marks = [(i, int(i % 3 > 0), 0) for i in range(400)]
    odd = [(600, None, "x", "y", 0, 9), (601, "", "x", "y", 0, 9), (None, rows[0][1], "x", "y", 0, 9), rows[1], rows[1]]
    docs = spark.createDataFrame(rows + odd, DOC).repartition(3)
    model = quality.train(docs.where("doc_id < 400"), spark.createDataFrame(marks + marks[:9] + [(None, 1, 1), (450, 7, 0)], MARK))
    got = docs.select("doc_id", "text", quality.quality_of(docs.text, model).alias("score")).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None and 400 <= r.doc_id < 500]
    assert sum(right) >= 0.95 * len(right)
    by_text: dict = {}
    for r in got:
        assert by_text.setdefault(r.text or "", r.score) == r.score

    comparison, text = quality.Comparison(model), rows[150][1].encode()
    difference, shrinking = comparison.measures(text)
    sizes = [sum(len(c.compress(text[i:i + 2048])) for i in range(0, len(text), 2048)) for c in comparison.compressors]
    assert difference == (sizes[1] - sizes[0]) / len(text) and shrinking == math.log(sum(sizes) / 2 / len(text))


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", "x", "y", 0, 9), (2, None, "x", "y", 0, 9)], DOC)
    none, one = spark.createDataFrame([], MARK), spark.createDataFrame([(1, 1, 0)], MARK)
    for labels in (none, one):
        model = quality.train(docs, labels)
        assert all(0 < r[0] < 1 for r in docs.select(quality.quality_of(docs.text, model)).collect())
    assert docs.limit(0).select(quality.quality_of(docs.text, model)).count() == 0


def test_jobs_over_a_folder(spark, sf_small):
    """The jobs return one row per document, or per source, order and step, with the columns and folds they promise."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    scored = quality.document_quality(spark, sf_small)
    assert scored.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    got = scored.collect()
    assert sorted(r.doc_id for r in got) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in got)
    audit = filter_audit.filter_orders(spark, sf_small)
    assert audit.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {t for _, t in audit.dtypes[3:]} == {"bigint"} and audit.count() == 600 * docs.select("source").distinct().count()
    assert hard_negatives.embedding_hard_negatives(spark, sf_small).dtypes == [
        ("anchor_id", "bigint"), ("positive_id", "bigint"), ("rank", "int"), ("negative_id", "bigint"), ("positive_score", "bigint"),
        ("negative_score", "bigint")]
