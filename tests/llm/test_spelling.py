"""Spelling variants against a plain version that compares all words with each other. All words are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tessera.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character tells ``a`` from ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts: dict[str, int]) -> dict[str, tuple]:
    forms, n_near = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if near(o, word)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word], n_near[word] = best if best and counts[best] >= 10 * n else None, len(others)

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n, n_near[w], counts.get(forms[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def words():
    draw, found = random.Random(2), {}
    for length in (7, 8, 8, 9, 63, 64, 65, 200):
        for _ in range(6):
            word = "".join(draw.choice("abé") for _ in range(length))
            for _ in range(12):
                at = draw.randrange(len(word))
                changed = draw.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "a" + word[at + 1 :]])
                found[changed] = int(10 ** draw.uniform(0.4, 4))
                word = draw.choice([word, changed])
    return found | {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaaaaaa": 2000, "lonelyword": 5}


def test_near_words(spark, words):
    found = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3))
    got = {r.word: (r.n_near, r.best.word) for r in found.collect()}
    want = {w: [o for o in words if near(o, w)] for w in words}
    assert got == {w: (len(o), min(o, key=lambda x: (-words[x], x))) for w, o in want.items() if o}


def test_forms_of_texts(spark, words):
    counts = {w: min(n, 300) for w, n in words.items() if len(w) < 100} | {"Straße": 5, "once" * 3: 1}
    draw, tokens = random.Random(4), [w.title() if i % 5 == 0 and w.isascii() else w for w, n in counts.items() for i in range(n)]
    draw.shuffle(tokens)
    texts = [" ".join(tokens[i : i + 500]) for i in range(0, len(tokens), 500)] + [None, "", "...", "łalphabet1betagamm alphabet_"]
    got = spelling.spelling_forms(spark.createDataFrame([(t, t, 1) for t in texts], "text string, word string, n int").repartition(4))
    seen = Counter({w: n for w, n in counts.items() if n > 1 and len(w) > 6}) + Counter({"alphabet": 2})
    assert {r.word: tuple(r)[1:] for r in got.collect()} == plain(seen)


def test_no_texts(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "text string")).count() == 0


def test_very_long_word(spark):
    """A word of 30,000 letters meets its variant without a rotation of that length for every letter."""
    word = "abcdefghij" * 3000
    texts = [(word,)] * 20 + [(word[:777] + word[778:],)] * 2
    got = {len(r.word): (r.form_n, r.n_near) for r in spelling.spelling_forms(spark.createDataFrame(texts, "text string")).collect()}
    assert got == {30000: (None, 1), 29999: (20, 1)}
