"""Corpus preparation jobs against plain Python on small rows. All texts, names and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import math
import os
import random
import re
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import archives, chat, contamination, language_model, near_duplicates, pieces, quality, secrets, urls
from tessera.llm.stored import Latest

RANDOM = random.Random(5)
WORDS = ["ba" + a + b for a in "klmnprst" for b in ("o", "u", "in", "eth", "é")]


def text(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


PASSAGE = text(60)
TEXTS = [
    None, "", "   ", "one", text(34), text(35), PASSAGE, text(20) + " " + PASSAGE, PASSAGE + "\n" + text(50), "a " * 90,
    text(400), text(80), text(80) + "　x",
]
TEXTS += [TEXTS[10], TEXTS[10] + " end", TEXTS[10].replace(WORDS[0], WORDS[1], 1), TEXTS[5]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).cache()


def test_near_duplicates(documents):
    def shingles(value):
        words = (value or "").lower().encode().split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets, parent = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in TEXTS:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents, size=4).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_similar_letters_among_many_from_one_template(spark):
    """Made-up letters, 78 percent alike; only the pairs in the middle reach 80 percent, by three words of their own."""
    template = [f"t{k}" for k in range(178)]
    pair = lambda i: i - i % 2 if 180 <= i < 220 else i
    letters = [" ".join(template + [f"p{pair(i)}w{k}" for k in range(3)] + [f"l{i}w{k}" for k in range(22)]) for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows, size=4).collect()}
    assert got == {i: pair(i) for i in range(400)}


def test_benchmark_items(spark, documents):
    items = spark.createDataFrame([("7", PASSAGE[: PASSAGE.index(" ", 90)]), ("8", "one"), ("9", None), ("10", "...")], "item_id string, text string")
    found = {r.doc_id: r for r in contamination.find_items(contamination.build_index(documents), items).collect()}
    assert {i for i, r in found.items() if "7" in r["items"]} == {6, 7, 8}
    assert found[3]["items"] == ["8"] and found[3].n_hit == 1 and found[0].n_words == 0 and len(found) == len(TEXTS)


def test_item_with_a_replaced_word_is_found_nearby(spark):
    """Made-up passage whose middle word is replaced, in an index of one shard and of one for each document."""
    words = [f"q{k}" for k in range(25)]
    rows = [(0, " ".join(words).replace("q12", "other")), (1, "q12 z"), (2, "q1 q2 z"), (3, " ".join(w + " z" * 99 for w in words))]
    items = spark.createDataFrame([("a", " ".join(words))], "item_id string, text string")
    for n in (1, 4):
        index = contamination.build_index(spark.createDataFrame(rows, "doc_id long, text string").repartition(n))
        assert {r.doc_id: r.near for r in contamination.find_items(index, items).collect()} == {0: ["a"], 1: [], 2: [], 3: []}, n


def test_quality(documents):
    judged = {r.doc_id: r for r in quality.judge(documents).select("doc_id", "_counts.*", "_verdict.*").collect()}
    assert judged[9].n_repeat_words == 90 and judged[9].base_failed and not judged[0].kept and judged[10].kept
    clashing = documents.withColumns({"_counts": F.lit("own"), "_verdict": F.lit(1), "document": F.lit(2)})
    kept = quality.keep_good(clashing)
    assert kept.columns == clashing.columns and {r._counts for r in kept.collect()} == {"own"}


def test_weak_credentials_need_a_partner():
    strong = 'token = "0123456789abcdef0123"'
    assert [s[0] for s in secrets.find_spans(strong)] == ["assign", "hex"]
    assert secrets.find_spans("password: short1 and nothing else") == []
    assert [s[0] for s in secrets.find_spans("user=anna password: short1")] == ["identifier", "weak_secret"]
    assert secrets.find_spans("user=anna\n\npassword: short1") == []


def test_distant_text_does_not_change_the_parts_of_a_passage():
    passage = "user=anna https://service.example/x"
    assert [s[0] for s in secrets.find_spans(passage)] == ["identifier", "endpoint"]
    assert secrets.find_spans(passage + "\n\n" + "word " * 99 + "token") == secrets.find_spans(passage)


def test_redaction(spark):
    rows = spark.createDataFrame([("x token=0123456789abcdefgh y",), (None,), ("",)], "t string")
    assert [r.t for r in rows.select(secrets.redact(F.col("t")).alias("t")).collect()] == ["x [assign] y", None, ""]


def test_pieces_equal_the_library_and_decode(documents):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for row in pieces.encode_documents(documents).collect():
        assert row.token_ids == model.encode(row.text or "") and row.restored


def test_scores_are_probabilities(documents):
    scores = language_model.score_documents(documents).collect()
    assert len(scores) == len(TEXTS) and all(r.score < 0 and r.base_score < 0 for r in scores)
    assert {r.doc_id: r.n_tokens for r in scores} == {i: len((t or "").encode().split()) + 1 for i, t in enumerate(TEXTS)}


def test_word_count_scores_equal_plain_python(documents):
    tokens = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [b" end"] for i, t in enumerate(TEXTS)}
    trained = Counter(w for i, words in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in words)
    n, total = sum(trained.values()), 0.1 * (len(trained) + 1)
    for row in language_model.score_documents(documents).collect():
        words = tokens[row.doc_id]
        assert (row.train_tokens, row.n_known) == (n, sum(w in trained for w in words))
        assert row.base_score == pytest.approx(sum(math.log10((trained[w] + 0.1) / (n + total)) for w in words))


@pytest.mark.parametrize("merge_above", [1, language_model.PAIRS])
def test_probabilities_after_each_ending_sum_to_one(documents, monkeypatch, merge_above):
    monkeypatch.setattr(language_model, "PAIRS", merge_above)
    words = sorted({w for t in TEXTS for w in re.findall(r"[^ \t-\r]+", (t or "").lower())}) + ["unseen"]
    others = (i for i in range(10**6, 10**7) if language_model.held_out(i))
    every_pair = [(next(others), " ".join(f"{w} {v}" for v in words) + f" {w}") for w in words] + [(next(others), "")]
    both = documents.select("doc_id", "text").union(documents.sparkSession.createDataFrame(every_pair, "doc_id long, text string"))
    rows, totals = language_model.learn(language_model.count_pairs(both, 3).cache(), 3)
    parts, sums = {}, Counter()
    for row in sorted(rows.collect(), key=lambda r: (r.part, r.kind, r.number or 0)):
        parts.setdefault(row.part, []).append(row.asDict())
    for known in parts.values():
        chances = language_model.Chances(known, totals)
        assert (chances.after > 0).all()
        for context, chance in zip(chances.pairs.contexts.tolist(), chances.after):
            sums[context] += chance
    assert len(sums) == len(words) + 1  # the end of a text stands before the next one
    assert list(sums.values()) == pytest.approx(np.ones(len(sums)))


def test_words_with_the_same_ending_predict_different_words(spark):
    """Made-up texts: "barking" is always followed by "dogs" and "sinking" by "ships"."""
    rows = [(i, "barking dogs" if i % 2 else "sinking ships") for i in range(400)]
    others = [i for i in range(1000, 1100) if language_model.held_out(i)][:2]
    rows += zip(others, ["barking dogs", "barking ships"])
    scores = {r.doc_id: r.score for r in language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert scores[others[0]] - scores[others[1]] > 1


def test_pairs_are_stored_small_and_old_versions_go(spark, tmp_path):
    """Made-up texts with ever new pairs of words: a pair takes under 7 bytes, and only the latest version of a table is left."""
    draw = random.Random(4)
    rows = [(i, " ".join(f"w{int(draw.paretovariate(0.7)) % 20000}" for _ in range(200))) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    counts = language_model.count_pairs(documents, 3).cache()
    pairs = language_model.Pairs(*language_model._arrays(counts.first().asDict()))
    assert sum(len(a) for a in counts.first().arrays) < 7 * len(pairs.context)
    latest = Latest("versions")
    first = latest.store(documents)
    (folder,) = {os.path.dirname(f.removeprefix("file://")) for f in first.inputFiles()}
    second = latest.store(first.groupBy("doc_id").count())
    assert not os.path.exists(folder) and second.count() == 2000


def test_few_pairs_are_summed_in_one_task(documents, monkeypatch):
    """Small tables in many parts do not make every part ask every other one; the probabilities are the same."""
    learnt, answers = [], []
    for pairs in (language_model.PAIRS_TO_SUM, 1):
        monkeypatch.setattr(language_model, "PAIRS_TO_SUM", pairs)
        rows, totals = language_model.learn(language_model.count_pairs(documents.select("doc_id", "text"), 6).cache(), 6)
        parts = {}
        for row in sorted(rows.collect(), key=lambda r: (r.part, r.kind, r.number or 0)):
            parts.setdefault(row.part, []).append(row.asDict())
        learnt.append({part: language_model.Chances(known, totals).after.tolist() for part, known in parts.items()})
        answers.append(sum(len(known) - 2 for known in parts.values()))
    assert learnt[0] == learnt[1] and answers[0] == len(learnt[0]) < answers[1]


def test_spare_bits_keep_hashes_apart():
    hashes = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    bits = np.uint64(language_model.spare_bits(hashes))
    assert bits > 30 and len(np.unique(hashes >> bits)) == 5000 > len(np.unique(hashes >> (bits + np.uint64(1))))


def test_scores_do_not_depend_on_the_number_of_tasks(spark):
    """Made-up texts in which every other word is the same; what is left is the noise of sampling."""
    draw, means = random.Random(3), []
    rows = [(i, " ".join(f"the w{int(draw.paretovariate(0.7)) % 5000}" for _ in range(60))) for i in range(4000)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in (1, 12):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        scores = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        means.append(scores.agg(F.sum("score") / F.sum("n_tokens")).first()[0])
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert abs(means[0] - means[1]) < 0.002, means


def test_archives(spark, tmp_path):
    html = "<p>" + "é" * 60
    pages = spark.createDataFrame([(3, "http://a/ b", html), (1, None, html), (2, "u", None), (None, "u", html), (5, "u", "x"), (6, "u", "x")], "page_id long, url string, html string")
    archives.write_archives(archives.plan_records(pages), str(tmp_path / "out"))
    got = {r.page_id: r for r in archives.read_archives(spark, str(tmp_path / "out")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), None: ("revisit", 1), 5: ("response", None), 6: ("response", None)
    }
    assert got[3].payload_digest == hashlib.sha256(html.encode()).hexdigest() and got[3].payload_bytes == len(html.encode())


def test_zip64_directory():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        with archive.open("data", "w", force_zip64=True) as member:
            member.write(b"abc")
        archive.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
    members = archives.directory(memoryview(file.getvalue()))
    assert list(members) == ["data"] and file.getvalue()[members["data"][0] :][: members["data"][1]] == b"abc"


def test_conversations(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (3, 0, "user", "hi"), (3, 1, "bot", "yes"), (4, 0, None, None), (4, 0, None, None), (None, 0, "user", "x")]
    got = chat.render(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.copies) for r in got} == {(2, 2, 2), (4, 1, 1)}
    assert "<|user|>\nhi<|end|>\n<|bot|>\nyes<|end|>\n" in {r.text for r in got}


def test_url_rules(spark):
    pages = [(1, "https://a.Example.org/es/x"), (2, "http://b.com/de/1?q"), (3, "http://shop.net/de/1"), (4, None), (5, "nohost"), (6, "http://x.org"), (7, "http://xorg/en")] + [(i, f"http://b.com/de/{i}") for i in range(8, 40)]
    got = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert [got[i].verdict for i in (1, 2, 3, 4, 5, 7)] == ["block", "block", "block", "allow", "allow", "allow"]
    assert got[1].host == "a.example.org" and got[1].rule == "example.org/es/" and got[2].path == "/de/1" and got[3].rule is None and got[6].rule is None


def test_url_rules_with_clashing_columns_and_without_rows(spark):
    columns = "page_id long, url string, host string, Path string, items string, page string, curated int, token string"
    pages = [(i, url, "h", "p", "kept", "q", i, "t") for i, url in enumerate(["http://b.com/de/1", "http://b.com/fr/1", None, "http://b.com/de/1", "x" * 200_000])]
    judged = urls.judge_urls(spark.createDataFrame(pages, columns))
    assert judged.columns == ["page_id", "url", "items", "page", "curated", "token", "host", "path", "rule", "verdict", "confidence"]
    assert {(r.page_id, r.items, r.curated, r.host, r.verdict) for r in judged.collect()} == {
        (0, "kept", 0, "b.com", "block"), (1, "kept", 1, "b.com", "allow"), (2, "kept", 2, "", "allow"), (3, "kept", 3, "b.com", "block"), (4, "kept", 4, "", "allow")
    }
    assert urls.judge_urls(spark.createDataFrame([], columns)).collect() == []


def test_very_long_words_and_space_marks_equal_the_library(spark):
    texts = ["a" * 20_000, "z" * 5_000, "ab" * 9_000 + " z", "▁", "a▁b", "▁▁ x ▁", "a\n▁b"]
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for row in pieces.encode_documents(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert row.token_ids == model.encode(row.text), row.text[:20]


def test_a_large_column_is_encoded_in_portions(monkeypatch):
    monkeypatch.setattr(pieces, "TEXT_BYTES", 1000)
    texts = [*TEXTS, None, "", "x" * 5000, "漢字 🙂"]
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    portions = list(pieces.encode_arrays([pa.array(texts), pa.array([], pa.string())], pieces.load_model(pieces.default_model())))
    assert max(sum(len((t or "").encode()) for t in texts[i : i + len(p)][1:]) for i, p in zip(np.cumsum([0, *map(len, portions)]), portions)) <= 1000
    assert [row["token_ids"] for p in portions for row in p.to_pylist()] == [model.encode(t or "") for t in texts]


def test_pairs_of_pieces_are_judged_once_for_all_tasks(monkeypatch):
    model, judged, weight = pieces.load_model(pieces.default_model()), [], pieces.Lattice._weight
    monkeypatch.setattr(pieces.Lattice, "kept", None, raising=False)
    monkeypatch.setattr(pieces.Lattice, "_weight", lambda self, *pair: judged.append(pair) or weight(self, *pair))
    first = list(pieces.encode_arrays([pa.array(["one small text"])], model))
    assert judged
    judged.clear()
    assert list(pieces.encode_arrays([pa.array(["one small text"])], model)) == first and not judged


def test_a_full_table_of_judged_pairs_changes_no_ids(monkeypatch):
    monkeypatch.setattr(pieces.Lattice, "kept", None, raising=False)
    monkeypatch.setattr(pieces, "PAIR_BITS", 2)
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    (rows,) = pieces.encode_arrays([pa.array(TEXTS)], pieces.load_model(pieces.default_model()))
    assert [row["token_ids"] for row in rows.to_pylist()] == [model.encode(t or "") for t in TEXTS]


def test_ids_spell_the_text(documents):
    model = pieces.load_model(pieces.default_model())
    encoded = pieces.encode_documents(documents)
    assert encoded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    for row in encoded.select("text", pieces.decode(F.col("token_ids"), model).alias("spelled")).collect():
        assert row.spelled == (row.text or "")


@pytest.mark.parametrize("at_once", [1, contamination.PLACES_AT_ONCE])
def test_benchmark_windows_against_all_windows(spark, documents, monkeypatch, at_once):
    """Every window of every item is compared with every place of every text, in one block and in several."""
    monkeypatch.setattr(contamination, "PLACES_AT_ONCE", at_once)
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 200 * at_once)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    items = {"b": PASSAGE, "a": TEXTS[10][50:300], "c": "One", "d": None, "e": "no such words", "f": TEXTS[11]}
    windows = {k: {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12))} for k, t in items.items() if (w := words(t))}
    want = {}
    for i, text in enumerate(TEXTS):
        w, hit, found = words(text), set(), set()
        for name, own in windows.items():
            for window in own:
                for at in range(len(w) - len(window) + 1):
                    if tuple(w[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found.add(name)
        want[i] = (len(w), len(hit), sorted(found))
    rows = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = contamination.find_items(contamination.build_index(documents), rows).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == want and len(got) == len(TEXTS)
