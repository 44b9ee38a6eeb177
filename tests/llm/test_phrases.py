"""Collocations against counting every phrase by hand."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tickvault.llm import phrases


def by_hand(rows, least, best):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found[lang].update(tuple(words[i : i + k]) for i in range(len(words)) for k in range(1, 6) if i + k <= len(words))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        scored = []
        for p in often.keys() - inside:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:best])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    # Made-up words, some with signs that sort before a blank.
    words, fixed = ["a", "a\x01", "b", "É", "New", "york", "-", "c\x1f"], ["new york city hall", "b  a\tb a b a", "a, b. a"]
    made = [(rng.choice(["en", "de", None]), " ".join(rng.choice(words + fixed) + rng.choice(["", "", ",", "\n"]) for _ in range(rng.randint(0, 40)))) for _ in range(300)]
    return [*made, ("en", None), ("en", ""), ("fr", " \t"), ("en", "a b " * 3000), *made[:9]]


@pytest.mark.parametrize("room", [phrases.SUBTREE, 5])
def test_collocations_match_brute_force(spark, rows, room):
    table = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, words string").repartition(4)
    got = phrases.find_collocations(table, least=12, best=60, room=room).collect()
    assert sorted(tuple(r) for r in got) == by_hand(rows, 12, 60)


def test_large_prefixes_are_divided(spark):
    rows = [("en", ["the", str(i % 3), str(i)], 1) for i in range(30)] + [("en", ["a"], 5)]
    table = spark.createDataFrame(rows, "lang string, words array<string>, n long")
    prefixes = {len(r.prefix) for r in phrases._grouped(table, 5, 12).where("words[0] = 'the'").collect()}
    assert prefixes == {2}
    assert {len(r.prefix) for r in phrases._grouped(table, 5, 5).where("words[0] = 'the'").collect()} == {3}


def test_more_splits_bring_no_more_suffixes(spark):
    rows = [("en", f"w{i} x{i}".encode()) for i in range(50)] * 40
    texts = spark.createDataFrame(rows, "lang string, text binary").repartition(40)
    parts = phrases._suffix_parts(texts, 5, [])
    distinct = parts.select("phrase").distinct().count()
    assert distinct == 101  # pairs, their second words and the empty suffix
    assert parts.count() <= distinct * spark.sparkContext.defaultParallelism


def test_nothing_gives_nothing(nothing):
    assert phrases.find_collocations(nothing).count() == 0
