"""Phrases against direct counts of all word groups. All texts are made up."""

from __future__ import annotations

import re
from collections import Counter

from paperlake.llm.phrases import collocations

ROW = "doc_id long, text string, lang string"


def strongest(rows, least, longest, top):
    count, total, found = Counter(), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    weak = set()
    for (lang, *words), n in phrases.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i:i + k])
                if 100 * n >= 80 * phrases[part]:
                    weak.add(part)
    for phrase in phrases.keys() - weak:
        lang, *words = phrase
        a, cuts = phrases[phrase], []
        for k in range(1, len(words)):
            left, right = count[(lang, *words[:k])], count[(lang, *words[k:])]
            cuts.append((2000000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranks, result = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= top:
            result.append((lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return result


def made_up_rows(rng, n):
    fixed = ["in spite of", "New York", "é à la", "a a a a a", "x1 y2 z3 w4 v5"]
    rows = []
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice("the of a é ß in new ÿ".split()) for _ in range(rng.randint(0, 25))]
        rows.append(("".join(p + rng.choice([" ", " ", "  ", "\t", ", ", "\n"]) for p in parts), rng.choice(["en", "en", "fr", None, ""])))
    return rows


def test_phrases_equal_direct_counts(spark, rng, same_rows):
    rows = made_up_rows(rng, 300) + [(None, "en"), ("", "en"), ("  ", None), ("New York " * 9000, "de"), ("q", "it")]
    docs = spark.createDataFrame([(None, *row) for row in rows], ROW)
    for least, longest, top in ((30, 4, 2000), (5, 4, 12), (12, 3, 2000)):
        expected = strongest(rows, least, longest, top)
        assert len(expected) > 20
        same_rows(collocations(docs, least=least, longest=longest, top=top), expected)


def test_no_phrases_in_an_empty_table_or_short_texts(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, None, None)], ROW)
    assert collocations(docs).collect() == []
    assert collocations(docs.limit(0)).collect() == []
