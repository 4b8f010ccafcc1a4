"""The corpus stages on rows whose ids are missing or repeated."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def invented(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c = (invented(random.Random(i), 200) for i in range(3))
    rows = [(7, a, "x"), (7, a, "x"), (3, a, "first"), (None, a, "x"), (None, b, "x"), (None, b, "x"), (7, c, "x")]
    got = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    assert got.columns == ["doc_id", "text", "lang"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(3, a, "first"), (None, b, "x"), (7, c, "x")], key=str)


def test_only_rows_with_benchmark_text_go(spark, tmp_path):
    a, b, c, d = (invented(random.Random(i), 50) for i in range(4))
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, a, "x"), (None, b, "x"), (7, a, "x"), (7, c, "x"), (8, d, "x")]
    got = corpus_pipeline.drop_benchmark_copies(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {r.text for r in got.collect()} == {b, c, d}


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some text", None), (2, "\u4f60\u597d", None), (3, "12 !", None), (4, "", None), (5, None, None)]
    got = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in got.collect()} == {1, 2}


def test_text_in_no_known_language_goes(spark):
    """Four invented languages with letters of their own, and a text in letters that none of them has."""
    rng = random.Random(5)
    rows = [(i, invented(rng, 20, ("abcde", "fghij", "klmno", "pqrst")[i % 4]), "wxyz"[i % 4]) for i in range(200)]
    rows.append((900, "".join(chr(0x3B1 + rng.randrange(17)) for _ in range(80)), None))
    got = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in got.collect()} == set(range(200))


def test_repeated_lines_go_and_the_rest_of_the_row_stays(spark):
    line, other = invented(random.Random(1), 12), invented(random.Random(2), 12)
    rows = [(1, f"{line}\n{other}", "x", 7), (2, line, "y", 8), (3, f"{line}\nown words here", "z", 9), (4, None, "n", None), (5, "", "e", 0)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, n_chars long")
    got = {tuple(r) for r in corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {rows[0], (3, "own words here", "z", 14), rows[3], rows[4]}
    assert corpus_pipeline.drop_repeated_lines(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text", "lang"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_whole_pipeline(spark, tmp_path):
    """Copies, benchmark text and repeated lines go, and all tokens of what is left are packed; an empty table packs nothing."""
    rng = random.Random(3)
    texts = ["\n".join(invented(rng, 30) for _ in range(3)) for _ in range(60)]
    leaked = texts[10].split("\n")[1]
    rows = [(i, t, "a", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "a", "s", 1), (101, texts[1].split("\n")[0] + "\n" + invented(rng, 30), None, None, None), (102, None, "a", "s", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, docs in (("full", rows), ("empty", [])):
        spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / name / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "full")).collect()
    assert {r.doc_id for r in packed} == {*range(60), 101} - {10}
    lengths = {r.doc_id: r.doc_tokens for r in packed}
    assert all(sum(r.length for r in packed if r.doc_id == i) == n for i, n in lengths.items()) and lengths[101] < lengths[2]
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
