"""The corpus operators against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from infraflow.llm import (decontaminate, embedding_dedup, language_id, line_dedup, lm_score, packing, passages, simhash,
                           toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, line string, component string, version int"


def invented(rng: random.Random, n: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented prose with exact and near copies, shared passages, repeated lines, nulls and odd characters."""
    rng = random.Random(4)
    out: list[str | None] = ["\n".join(invented(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    passage = invented(rng, 120)
    out += [f"{invented(rng, 9)} {passage} {invented(rng, 9)}" for _ in range(4)]
    out += [out[3], out[3], out[5] + " more", None, "", " \n\t ", "É ß x\x1cy ###", "a a a a a a\n" * 100, invented(rng, 5000)]
    words = out[60].split(" ")
    out += [" ".join(words[:50] + ["changed"] + words[51:]), " ".join(words[:70] + words[71:])]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts under ids in mixed order, beside columns whose names the operators use themselves."""
    rows = [((i * 7) % 101, t, "en", "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(texts) -> dict[int, str]:
    return {(i * 7) % 101: t for i, t in enumerate(texts)}


def roots(ids: list[int], linked) -> dict[int, int]:
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(len(words) - 3, 1))] if words else [0]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: fingerprint(t) for i, t in by_id(texts).items()}
    expected = roots(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_simhash_connects_a_dense_group(spark):
    """Many fingerprints around one: linked in a chain of fewer links than pairs, all in one component."""
    prints = [0, *(1 << a | 1 << b for a in range(30) for b in range(a))]
    links = simhash.links_between(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links) and len(links) < len(prints) ** 2 / 2
    from infraflow.llm.graph import components
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node for r in found} == set(prints) and {r.component for r in found} == {0}


def near_lines(a: list[bytes], b: list[bytes]) -> bool:
    """One word apart, or one character for lines of up to three words; for lines whose numbers agree."""
    if len(a) >= 4 and len(b) >= 4:
        return line_dedup.within_one_word(a, b)
    a, b = b" ".join(a).decode(), b" ".join(b).decode()
    return max(a.count(" "), b.count(" ")) < 3 and min(len(a), len(b)) >= 12 and line_dedup.within_one_word(list(a), list(b))


def test_short_near_copies_go_and_distinct_short_lines_stay(spark):
    lines = ["anat with by of nteres atre are.", "tolyoued with by of nteres atre are.", "subscribe to our letter", "subscribe to our letters",
             "Continue reading", "Continue reading.", "Page 3 of 10", "Page 4 of 10", "Chapter twelve 1", "Chapter twelve 2", "yes", "yet",
             "red car", "red cat", "one two three four", "four three two one", "abcdefghijklm", "a b c d e f g h i j k l m"]
    got = line_dedup.deduplicate_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert got.text.split("\n") == [x for i, x in enumerate(lines) if i not in (1, 3, 5)]


def test_repeated_lines(docs, texts):
    seen: list[list[bytes]] = []
    expected = {}
    for i, text in sorted(by_id(texts).items()):
        kept = []
        for line in (text or "").split("\n"):
            words = line.encode().lower().split()
            if not words or not any(w == words or near_lines(w, words) for w in seen):
                kept.append(line)
            seen += [words] if words else []
        expected[i] = None if text is None else "\n".join(kept)
    got = line_dedup.deduplicate_lines(docs, carry=["version", "line"]).collect()
    assert {r.doc_id: r.text for r in got} == expected and all(r.carried.version == 1 for r in got)
    assert line_dedup.deduplicate_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("a,b,near", [("a b c", "a b c", True), ("a b c", "a x c", True), ("a b", "a b c", True),
                                      ("b c", "a b c", True), ("a b c", "a c b", False), ("a", "a b c", False)])
def test_lines_within_one_word(a, b, near):
    assert line_dedup.within_one_word(a.split(), b.split()) == line_dedup.within_one_word(b.split(), a.split()) == near


def test_benchmark_passages(spark, docs, texts):
    items = [(1, " ".join(texts[60].split(" ")[20:45])), (2, texts[7]), (3, "one two"), (None, texts[9]), (5, None), (6, "...")]
    up = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(up))
    expected = {}
    for i, text in by_id(texts).items():
        own, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            for k in range(max(len(w) - 9, 1) if w else 0):
                window = w[k:k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found |= {str(item)} - {"None"}
        expected[i] = (len(own), hit, found)
    bench = spark.createDataFrame(items, "item_id long, text string")
    for size in (8_000_000, 200):  # one automaton, and several
        got = decontaminate.find_passages(docs, bench, automaton_chars=size).collect()
        assert {r.doc_id: (r.n_words, {w for x in r.runs for w in range(x["first"], x["last"] + 1)}, set(r.item_ids))
                for r in got} == expected
        for r in got:
            for x in r.runs:
                assert len(words(r.text[x["start"]:x["end"]])) == x["last"] - x["first"] + 1
    assert not any(r.runs for r in decontaminate.find_passages(docs, bench.limit(0)).collect())


def test_repeated_passages(docs, texts):
    data = {i: (t or "").encode() for i, t in by_id(texts).items()}
    count = Counter(b[k:k + 400] for b in data.values() for k in range(len(b) - 399))
    expected = {}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 399):
            if count[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        expected[i] = bytes(np.frombuffer(b, np.uint8)[~gone])
    got = passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == expected
    assert all(r.n_bytes - sum(x["end"] - x["start"] for x in r.removed) == len(r.kept) for r in got)


def test_long_text_is_hashed_in_pieces(monkeypatch):
    rng = random.Random(1)
    text = invented(rng, 9000).encode()
    whole = passages.runs_of_suffixes([text], 400, 280)
    assert whole[2].sum() == len(text) - 399
    monkeypatch.setattr(passages, "SPAN", 1 << 13)
    pieces = passages.runs_of_suffixes([text], 400, 280)
    assert pieces[2].sum() == len(text) - 399 and set(pieces[3]) == set(whole[3])


def test_packing_keeps_every_token(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in by_id(texts).items()}
    got = packing.pack(docs, path, capacity=512).collect()
    seen, places = Counter(), {}
    for r in got:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
        seen[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert seen == {i: len(x) for i, x in ids.items()}
    for slots in places.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 512


def test_texts_encoded_together_keep_their_ids(monkeypatch):
    """Invented texts with odd signs; the words known so far are forgotten between and within calls."""
    monkeypatch.setattr(packing, "KNOWN_WORDS", 12)
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["", "\n\n a  b\n", "\u0130stanbul \u03a3\u03b1\u03c2 \u0391\u03a3. x,y.", "'tis don't.", "a\x01b \x1c c\td", "\ud55c\uad6d\uc5b4, 12.", "e\u0301 \u00c9. ,", " "]
    for texts in (odd, odd[::-1], ["one word, One. one"], []):
        ids, edges = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == [
            encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    sizes = [0, 3, 30, 2, 2, 0, 9]
    assert [i for a, b in packing.runs_of_bytes(pa.array(["x" * n for n in sizes]), 10) for i in range(a, b)] == list(range(7))


def test_patterns_hold_every_length():
    rng = random.Random(2)
    histogram = Counter(rng.randint(1, 100) for _ in range(3000))
    patterns = packing.pack_lengths(dict(histogram), 100)
    held = Counter()
    for n, slots in patterns:
        assert sum(length * copies for length, copies in slots) <= 100
        for length, copies in slots:
            held[length] += n * copies
    assert held == histogram
    assert sum(n for n, _ in patterns) * 100 < 1.05 * sum(k * v for k, v in histogram.items())


def test_vector_groups(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = [*base, *(base[:10] + rng.normal(size=(10, 16)) * 0.1), base[0], base[0] * 3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(100 + i, v) for i, v in enumerate(odd)] + [(None, rows[0][1])]
    x = np.array([v / np.linalg.norm(v) for v in vectors])
    near = x @ x.T >= 0.9
    root = roots(list(range(len(x))), lambda a, b: near[a, b])
    expected = {i: (int(near[i].sum()) - 1, root[i]) for i in range(len(x))} | {100 + i: (0, 100 + i) for i in range(len(odd))}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = embedding_dedup.near_vectors(frame, n_pivots=16).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected | {None: (0, None)}
    assert embedding_dedup.near_vectors(frame.limit(0)).count() == 0


def test_long_pivot_lists_are_split(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 8)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in 1 + rng.normal(size=8) * 0.05]) for i in range(60)]
    got = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), n_pivots=6).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_links_inside_a_large_group_are_found(spark):
    """A third of the vectors are near copies of one; their links are counted like any others."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(1500, 32))
    x[:500] = x[0] + rng.normal(size=(500, 32)) * 0.2 * np.linalg.norm(x[0]) / 32**0.5
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_vectors(frame, n_pivots=128).collect()}
    assert links.sum() > 200_000 and all(got[i] <= n for i, n in enumerate(links))
    assert sum(got.values()) >= 0.99 * links.sum()


def test_url_rules(spark):
    urls = {"http://A.Org/x?q=1": ("a.org", "/x", "org/", "allow"), "http://b.example.org/en/12": ("b.example.org", "/en/12", "example.org/en/1", "block"),
            "http://x.com/de/1#top": ("x.com", "/de/1", "com/de/", "block"), "http://notorg/": ("notorg", "/", None, None),
            "x.org/": ("", "", None, None), "http://org": ("org", "", None, None)}
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(99, None, "x"), (None, "http://c.org/", "x")]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    assert len(got) == len(rows) and (got[99].host, got[99].path) == ("", "")
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule) and got[i].verdict in ((verdict,) if verdict else ("allow", "block"))
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_url_shapes_are_learned(spark):
    """Blocked invented URLs are long and full of digits; unseen ones of either kind are told apart."""
    rng = random.Random(6)
    rows = [(i, f"http://h.{zone}/{'9' * rng.randint(20, 40) if i % 2 else 'abc'}") for i in range(600)
            for zone in [("bad" if i % 2 else "good") if i < 400 else "new"]]
    got = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), (("bad/", "block"), ("good/", "allow")))
    new = got.where("rule is null").collect()
    assert len(new) == 200 and sum((r.verdict == "block") == bool(r.page_id % 2) for r in new) >= 190


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    rows = [(i, invented(rng, 20, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(frame.where("doc_id < 150"))
    other = spark.createDataFrame([(900, None, "aa"), (901, "", None), (902, "12 !", "aa")], frame.schema)
    got = {r.doc_id: r.p for r in frame.union(other).select("doc_id", language_id.language_of(F.col("text"), model).alias("p")).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(150, 200))
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= p.score <= 1 for p in got.values())
    assert language_id.train(frame.limit(0)).predict("abc") == ("und", 0.0)
    # Number signs are no letters.
    assert model.predict("\u00bd \u00b2 12") == ("und", 0.0) and model.predict("\u00bd a")[0] != "und"


def test_toxic_words_are_learned():
    """Invented texts; the made-up word "grobnik" stands for abuse."""
    rng = random.Random(9)
    known = invented(rng, 300).split()
    texts = [" ".join(rng.choices(known, k=60)) for _ in range(400)]
    labels = np.array([i % 4 == 0 for i in range(400)], np.int64)
    for i in np.flatnonzero(labels):
        words = texts[i].split()
        words[rng.randrange(60)] = "Grobnik!" if i % 3 else "grobniks"
        texts[i] = " ".join(words)
    scorer = toxicity.Scorer(toxicity.fit(texts[:300], labels[:300]))
    logits = scorer.logits([*texts[300:], ""])
    assert np.isfinite(logits).all() and ((logits[:-1] > 0) == labels[300:]).mean() > 0.95


def test_toxicity_is_learned_from_long_texts_alone(spark):
    """Invented texts of over 6,000 characters; the made-up word "grobnik" stands for abuse."""
    rng = random.Random(11)
    known = invented(rng, 300).split()
    rows = []
    for i in range(120):
        words = rng.choices(known, k=1500)
        if i % 2:
            words[rng.randrange(1500)] = "grobnik"
        rows.append((i, " ".join(words), i % 2))
    assert min(len(r[1]) for r in rows) > 6000
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.where("doc_id < 90").drop("toxic"), frame.drop("text"))
    score = model.probability(toxicity.Scorer(model).logits([r[1] for r in rows[90:]]))
    assert ((score > 0.5) == [r[2] for r in rows[90:]]).mean() > 0.9


def test_text_without_blanks_is_scored_to_its_end():
    """Invented text in one piece: every part of it counts."""
    text = "".join(chr(0x4E00 + i) for i in range(300))
    parts = toxicity.words_of(text)
    assert max(map(len, parts)) == 64 and all(any(text[i:i + 5] in p for p in parts) for i in range(296))
    logits = toxicity.Scorer(toxicity.new_model()).logits([text, text[:-5] + "abcde", text[:100] + "abcde" + text[105:]])
    assert len(set(logits.tolist())) == 3


def test_word_likelihoods(docs, texts):
    got = lm_score.score_documents(docs, F.col("doc_id") % 10 != 0).collect()
    own = {i: [*(t or "").encode().lower().split(), b" "] for i, t in by_id(texts).items()}
    count = Counter(w for i, words in own.items() if i % 10 for w in words)
    total, scale = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    for r in got:
        base = sum(math.log10((count[w] + 0.1) / scale) for w in own[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(own[r.doc_id]), sum(count[w] > 0 for w in own[r.doc_id])) and r.score < 0


def test_copies_keep_their_rows_and_likelihoods(spark):
    """Invented texts with odd white space, rare words and rows that occur twice: every row comes back, scored as its words are."""
    rows = [(i, f" w{i}  Common\tEnd{i}\x0b") for i in range(1, 30)]
    rows += [rows[6], (None, "common"), (None, "common"), (30, None), (31, " \n ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = lm_score.score_documents(frame, F.lit(True)).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)
    own = [[*(t or "").encode().lower().split(), b" "] for _, t in rows]
    count = Counter(w for words in own for w in words)
    scale = sum(count.values()) + 0.1 * (len(count) + 1)
    expected = {i: (len(w), sum(math.log10((count[x] + 0.1) / scale) for x in w)) for (i, _), w in zip(rows, own)}
    for r in got:
        assert (r.n_tokens, r.n_known) == (expected[r.doc_id][0],) * 2 and r.base_score == pytest.approx(expected[r.doc_id][1])


def test_texts_are_split_once_for_model_and_rare_words(spark):
    """One pass over the texts gives both a document's own values and its words beyond the frequent ones."""
    frame = spark.createDataFrame([(1, 5, "seen new new"), (2, 6, None)], "doc_id long, version long, text string")
    counts, tails = np.array([3.0, 2.0]), np.full(lm_score.TAIL_CLASSES, 50.0)
    model = lm_score.LanguageModel([b"seen"], counts, tails, 5, 2, lm_score.new_weights(counts, tails))
    parts = lm_score.scored_parts(frame, model).collect()
    assert {(r.doc_id, bytes(r.word), r.times) for r in parts if r.network is None} == {(1, b"new", 2)}
    assert {(r.doc_id, r.times, r.known) for r in parts if r.network is not None} == {(1, 4, 2), (2, 1, 1)}


def test_likelihood_does_not_depend_on_neighbours():
    """A document scored alone and among others gets the same number, so its state starts and ends with it."""
    words = [f"w{i}".encode() for i in range(2000)]
    counts = np.arange(2001, 0, -1).astype(float)
    tails = np.full(lm_score.TAIL_CLASSES, 50.0)
    model = lm_score.LanguageModel(words, counts, tails, int(counts.sum()), 2001, lm_score.new_weights(counts, tails))
    rng = random.Random(1)
    encoded = [model.encode(" ".join(f"w{rng.randrange(2500)}" for _ in range(n))) for n in (0, 3, 70, 200, 9)]
    together = model.score(encoded, lanes=2)
    assert together == pytest.approx([model.score([e])[0] for e in encoded], rel=1e-5)


def test_class_scores_are_not_all_held_at_once():
    """Chances and gradients are those of plain softmaxes, and memory stays far below a score for every word and class."""
    counts, tails = np.arange(2500, 0, -1).astype(float), np.full(lm_score.TAIL_CLASSES, 50.0)
    model = lm_score.LanguageModel([f"w{i}".encode() for i in range(2499)], counts, tails, int(counts.sum()), 2500,
                                   lm_score.new_weights(counts, tails))
    rng = np.random.default_rng(2)
    target, w = rng.integers(0, 2500, 60_000), model.weights
    states = rng.normal(size=(len(target), lm_score.UNITS)).astype(np.float32)
    tracemalloc.start()
    got = model.log_probability(states, target)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(target) * lm_score.CLASSES * 4 * 1.5

    def plain(i: int, state: np.ndarray) -> float:
        def chance(scores, at):
            return scores[at] - np.log(np.exp(scores).sum())
        k = int(model.group[target[i]])
        out = chance(state @ w["class"] + w["class_bias"], k)
        if k < lm_score.HEAD_CLASSES:
            out += chance(state @ w["word"][k] + w["word_bias"][k], target[i] % lm_score.CLASS_WORDS)
        return out / math.log(10) + model.log_tail[target[i]]

    gradients: dict = {}
    model.log_probability(states, target, gradients)
    for i in range(0, len(target), 3001):
        state, step = states[i].astype(float), np.eye(lm_score.UNITS)[i % lm_score.UNITS] * 1e-3
        assert got[i] == pytest.approx(plain(i, state), abs=1e-4)
        slope = (plain(i, state - step) - plain(i, state + step)) * math.log(10) / 2e-3
        assert gradients["states"][i] @ step * 1e3 == pytest.approx(slope, abs=1e-4)


def test_word_order_is_learned_from_every_text(spark):
    """Invented words whose order stands only in one long text, outside the sample on which the network starts."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfgh" for b in "aeiou"]
    mixed = [(i, " ".join(rng.choices(words, k=50))) for i in range(40)]
    frame = spark.createDataFrame([*mixed, (99, " ".join(words * 700))], "doc_id long, text string")
    counts = lm_score.count_words(frame)
    model = lm_score.train(frame, counts, sample_chars=0)
    ahead, back = model.score([model.encode(" ".join(words)), model.encode(" ".join(words[::-1]))])
    assert ahead > back + 10
    follows = 10.0 ** model.follows
    assert np.allclose(follows.sum(axis=1), 1, atol=1e-3)


def test_the_network_learns_from_all_tasks(spark):
    """The weights are the mean of what each task makes of its texts, and suit texts of every task better than before."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "bcdfgh" for b in "aeiou"]
    halves = [[" ".join(order * 400) for _ in range(3)] for order in (rng.sample(words, 30), rng.sample(words, 30))]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(sum(halves, []))], "doc_id long, text string")
    start = lm_score.train(frame.limit(0), lm_score.count_words(frame), sample_chars=0)
    _, weights = lm_score.learn_everywhere(frame.repartitionByRange(2, "doc_id").sortWithinPartitions("doc_id"), start)
    own = []
    for texts_ in halves:
        learner = lm_score.Learner(start)
        learner.add([start.encode(t) for t in texts_])
        learner.learn()
        own.append(learner.model.weights)
    for name, w in weights.items():
        assert np.allclose(w, (own[0][name] + own[1][name]) / 2, atol=1e-4)
    encoded = [start.encode(half[0]) for half in halves]
    start.follows = None
    before = start.score(encoded)
    start.weights = weights
    assert (start.score(encoded) > before).all()
    assert lm_score.learn_everywhere(frame.limit(0), start)[1] is start.weights


def test_digest_of_nothing(spark):
    """An empty document has the digest of no bytes."""
    frame = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert hashlib.sha256(bytes(passages.remove_repeated_passages(frame).first().kept)).hexdigest() == hashlib.sha256(b"").hexdigest()


def test_passages_of_just_under_and_over_the_threshold(spark):
    """Shared passages of 340 to 399 bytes, over 50 words each, stay; from 400 bytes on they go from both documents."""
    rng = random.Random(12)
    rows, expected = [], {}
    for i, size in enumerate((340, 398, 399, 400, 401, 460)):
        passage = invented(rng, 200, "abcdefgh")[:size]
        for side in (0, 1):
            # Digits and capitals around it differ, so that nothing but the passage is shared.
            before, after = f"{i}{side}" * 30, f"{'XY'[side]}{i}" * 30
            rows.append((2 * i + side, before + passage + after))
            expected[2 * i + side] = (before + after if size >= 400 else before + passage + after).encode()
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: bytes(r.kept) for r in found.collect()} == expected


def test_jobs_return_their_columns(spark, sf_small):
    """The jobs over a folder: columns, folds and derived values, one row per document."""
    ids = {r[0] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id").collect()}

    def rows(job, *columns):
        found = job(spark, sf_small)
        assert tuple(found.columns[:len(columns)]) == columns
        got = found.collect()
        assert {r[0] for r in got} == ids
        return got

    def fold(i, n):
        return zlib.crc32(str(i).encode()) % n

    for r in rows(toxicity.document_toxicity, "doc_id", "held_out", "score", "predicted"):
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    for r in rows(language_id.language_predictions, "doc_id", "held_out", "lang_pred", "score"):
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
    for r in rows(decontaminate.contaminated_documents, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"):
        assert r.contaminated == (r.n_hit > 0) == (r.n_items > 0) and (r.n_items or r.items_sha256 == hashlib.sha256(b"").hexdigest())
    for r in rows(passages.documents_without_repeated_passages, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"):
        assert (r.n_spans > 0) == (r.n_removed > 0) and r.n_spans * 400 <= r.n_removed <= r.n_bytes and len(r.kept_sha256) == 64
    for r in rows(simhash.document_groups, "doc_id", "fingerprint", "component_id"):
        assert len(r.fingerprint) == 16 and r.component_id <= r.doc_id
