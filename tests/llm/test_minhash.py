"""Groups of similar texts, against comparing all sets by hand."""

import random

from pyspark.sql import functions as F

from tickvault.llm import minhash


def by_hand(rows, percent=80):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    group = {k: k for k in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {k: (len(s), group[k]) for k, s in sets.items()}


def made_up_copies():
    """A crowd of copies of one text with a few to many words replaced, small groups, and texts of their own."""
    rng = random.Random(12)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(260):
        words = list(base)
        for at in rng.sample(range(120), rng.choice([0, 2, 4, 6, 7, 8, 12])):
            words[at] = f"x{i}y{at}" if rng.random() < 0.8 else f"z{at}"
        rows.append(" ".join(words))
    for i in range(40):
        words = [f"s{i}t{k}" for k in range(rng.randint(1, 60))]
        rows += [" ".join(words), " ".join([*words, "and", "more"]), " ".join(words).upper()]
    return list(enumerate(rows))


def test_groups_match_brute_force_in_a_crowd(spark):
    rows = made_up_copies()
    got = minhash.group_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == by_hand(rows)


def test_rare_shingles_lose_no_pair(spark):
    rows = made_up_copies()[:120]
    sets = {k: set(zip(t.split(), t.split()[1:])) for k, t in rows}
    codes = {s: i for i, s in enumerate(sorted(set().union(*sets.values())))}
    crowd = spark.createDataFrame([(k, len(s), k, sorted(codes[x] for x in s)) for k, s in sets.items()], "id long, size long, group long, shingles array<long>")
    found = {(r.a, r.b) for r in minhash._by_rare_shingles(crowd, 80).collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert similar <= found and len(found) < 120 * 119 / 2


def test_keys_are_shuffled_once(spark):
    codes = [list(range(14)), [0, 1, *range(20, 32)], list(range(40, 54))]
    distinct = spark.createDataFrame([(i, 10 + i, c) for i, c in enumerate(codes)], "id long, size long, codes array<long>")
    tables = minhash._tables(distinct)
    assert sorted((r.id, r["size"], r["n"], tuple(r.least)) for r in tables.drop("key").toLocalIterator()) == [(0, 10, 2, (0, 10)), (1, 11, 2, (0, 10))]
    assert tables._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_odd_rows(odd, odd_texts, nothing):
    got = {r.doc_id: r for r in minhash.group_similar(odd.withColumnsRenamed({"n_words": "id", "shard": "size"})).collect()}
    assert {k: (r.n_shingles, r.component_id) for k, r in got.items()} == by_hand(odd_texts)
    assert [got[i].component_id for i in range(4)] == [0, 1, 2, 3]
    shared = odd.withColumn("doc_id", F.when(F.col("doc_id") > 9, F.col("doc_id")))
    assert minhash.group_similar(shared).count() == odd.count()
    assert minhash.group_similar(nothing).count() == 0
