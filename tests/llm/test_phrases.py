"""Collocations against direct counting, on small texts made up for these tests."""

import random
import re
from collections import Counter

import pytest

from crease.llm import phrases


def plain_phrases(docs, top, least):
    """Every language's collocations by counting all phrases of all texts."""
    f, n = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f.update((lang, *words[k : k + size]) for k in range(len(words) - size + 1))
    found = {key: a for key, a in f.items() if len(key) > 2 and a >= least}
    out = {}
    for (lang, *words), a in found.items():
        if len(words) == 2 and any(len(o) == 4 and o[0] == lang and words in ([*o[1:3]], [*o[2:]]) and 100 * b >= 50 * a for o, b in found.items()):
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, n[lang], -score)
        for lang, rows in out.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)
    )


@pytest.mark.parametrize("top, held", [(2000, 600_000), (7, 10)])
def test_phrases_equal_direct_counts(spark, monkeypatch, top, held):
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    rng = random.Random(4)
    words = ["new", "York", "city", "É", "é", "the", "of", "a\xa0b", "x\x00", "\U0001f600", "und"]
    docs = [(None, "en"), ("", None), (" \t\n", "de"), ("one", "fr"), ("the of " * 40_000, "en")]
    for k in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.randint(0, 60)))
        docs.append((text, ("en", "de", None, "und")[k % 4]))
    rows = [(t, lang, 0, "") for t, lang in docs]
    df = spark.createDataFrame(rows, "text string, lang string, n long, phrase string").repartition(4)
    got = phrases.top_phrases(df, top=top)
    assert sorted(map(tuple, got.collect())) == plain_phrases(docs, top, 10)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert phrases.top_phrases(df.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    big = 9_000_000_000_007
    counts = spark.createDataFrame([("en", "a", 1, big + 2), ("en", "b", 1, big + 1), ("en", "a b", 2, big)], "lang string, phrase string, words int, n long")
    assert phrases.scored_phrases(counts).first()["score"] == 1_000_000 * big * big // ((big + 2) * (big + 1))
