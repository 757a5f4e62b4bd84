"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random
import re
from collections import Counter

import pytest

from orderlens.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int"


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) - len(a) == 1 and a[at:] == b[at + 1:])


def _plain(texts, least_count=5, ratio=5):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in Counter(w for w in runs if len(w) >= 6).items() if n >= least_count}
    near = {w: set() for w in words}
    for a, b in itertools.combinations(words, 2):
        if _one_edit(a, b):
            near[a].add(b)
            near[b].add(a)
    best = {w: min(s, key=lambda x: (-words[x], x)) for w, s in near.items() if s}
    form = {w: f for w, f in best.items() if words[f] >= ratio * words[w]}
    out = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, n, len(near[w]), form.get(w), words.get(form.get(w)), root))
    return sorted(out)


def _found(df):
    return sorted(tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in df.collect())


def test_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abßÉd", k=rng.randint(6, 9))) for _ in range(60)]
    for w in list(words):  # made-up variants: one letter more, less or other, in chains
        for _ in range(4):
            i = rng.randrange(len(w))
            w = w[:i] + rng.choice(["", "x", "a" + w[i]]) + w[i + 1:]
            words.append(w)
    words += ["aaaaaa", "aaaaaaa", "aaaaaaaa", "aaaaab", "baaaaa", "abcabcabc", "abcabcabcabc", "short", "a" * 5000, "a" * 5001]
    texts = [" ".join(itertools.repeat(w, rng.choice([3, 5, 6, 30, 160, 900]))) for w in words]
    texts += [None, "", "×÷ 12", "Aaaaaa,aaaaaa\naaaaaa-aaaaaa"] + [texts[0]] * 3
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    want = _plain(texts)
    assert _found(spelling.spelling_variants(docs)) == want
    assert any(r[3] and r[5] != r[3] for r in want)


def test_two_pivots_lie_apart_within_the_prefix():
    rng = random.Random(5)
    for _ in range(500):
        word = "".join(rng.choices("abc", k=rng.randint(4, 12)))
        grams = {a + b: rng.randint(1, 4) for a in "abc" for b in "abc"}
        (left, right), prefix = spelling.pivots_and_prefix(word, grams)
        assert len(prefix) >= 3 and {left, right} <= set(prefix) and right - left >= 2
        cost = lambda i: grams[word[i:i + 2]]
        assert cost(left) + cost(right) == min(cost(i) + cost(j) for i in prefix for j in prefix if j - i >= 2)


def test_empty_table_and_bad_arguments(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert spelling.spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(empty, least_length=3)
