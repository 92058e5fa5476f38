"""Collocations against counting every phrase in plain Python, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from aislewatch.llm import phrases


def _brute_force(docs, least, percent):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    out = set()
    for (lang, *words), a in frequent.items():
        size, held = len(words), False
        for (other, *longer), b in frequent.items():
            if other == lang and len(longer) > size and 100 * b >= percent * a:
                held |= any(longer[i : i + size] == words for i in range(len(longer) - size + 1))
        if not held:
            n = totals[lang]
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, size)]
            score, k = min((1000 * a * n // (left * right), i) for i, (left, right) in enumerate(cuts))
            out.add((lang, " ".join(words), a, *cuts[k], n, score))
    return out


@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_equal_brute_force(spark, percent):
    rng = random.Random(4)
    words = ["Ab", "c", "dé", "ef", "Éa", "g-h", "i", "j*"]
    texts = []
    for _ in range(120):
        parts = rng.choices([*words, "new york city", "of  the\tab c i j*", "c c c c c c c", ". ", ",", "!x", "\n", "\r\n"], k=rng.randint(0, 30))
        texts.append((" ".join(parts), rng.choice(["en", "fr", None, "a b", ""])))
    texts += [(None, "en"), ("", None), ("...", "en"), ("c " * 3000, "en")] + texts[:10]
    docs = spark.createDataFrame(texts, "text string, lang string")
    docs = docs.selectExpr("*", "'x' as phrase", "1 as n")
    found = phrases.collocations(docs.repartition(5), 5, percent).collect()
    expected = _brute_force([(t, g if g != "" else "\0") for t, g in texts], 5, percent)
    assert {tuple(r) for r in found} == {(g if g != "\0" else "", *rest) for g, *rest in expected}
    assert len(found) == len(expected) > 50


def test_no_texts_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_filter_lets_every_frequent_phrase_through(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_FILTER_BITS", 8)
    docs = spark.createDataFrame([("a b c d e f " * 5 + " ".join(map(str, range(900))), "en")] * 2, "text string, lang string")
    found = {r["phrase"] for r in phrases.collocations(docs, 10).collect()}
    assert found == {"a b c d e", "b c d e f"}
