"""Repeats and near copies, against brute force on small texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tickvault.llm import repeats, simhash
from tickvault.llm.components import connected_components


def cut_by_hand(rows, width):
    """What is left when every byte under a string that starts twice is removed."""
    seen = Counter(d[i : i + width] for _, t in rows for d in [(t or "").encode()] for i in range(len(d) - width + 1))
    out = []
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if seen[data[i : i + width]] > 1:
                gone[i : i + width] = b"\1" * width
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out.append((key, len(data), sum(gone), (b"\0" + gone).count(b"\0\1"), left))
    return sorted(out)


def test_repeats_match_brute_force(spark):
    rng = random.Random(3)
    # Made-up texts that share passages around the least length, within and across rows.
    shared = ["".join(rng.choices("abcdé ", k=n)) for n in (90, 99, 100, 101, 160, 400)]
    rows = []
    for i in range(60):
        parts = ["".join(rng.choices("abcdé ", k=rng.randint(0, 150))) for _ in range(3)]
        rows.append((i, rng.choice(shared).join(parts)))
    rows += [(60, None), (61, ""), (62, "ab" * 300), (63, rows[0][1]), (64, "z" * 99)]
    got = repeats.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 100).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in got) == cut_by_hand(rows, 100)


def test_repeats_in_long_texts_and_odd_rows(monkeypatch, odd, odd_texts, nothing):
    monkeypatch.setattr(repeats, "BLOCK", 500)
    data = dict(odd_texts)[12].encode()
    parts = [x for part in repeats.anchors(data, 200) for x in zip(part[2], part[3], strict=True)]
    assert sum(n for _, n in parts) == len(data) - 199 and parts[0][0] == 0
    monkeypatch.undo()
    assert repeats.cut_repeats(odd).count() == len(odd_texts) + 1
    kept = repeats.without_repeats(odd)
    assert kept.columns == odd.columns
    assert {0, 1, 4, 5} <= {r.doc_id for r in kept.collect()}
    assert repeats.cut_repeats(nothing).count() == repeats.without_repeats(nothing).count() == 0


def groups_by_hand(hashes, bits):
    parent = {h: h for h in hashes}

    def root(h):
        while parent[h] != h:
            h = parent[h]
        return h

    for a in parent:
        for b in parent:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= bits:
                parent[root(a)] = root(b)
    return {h: root(h) for h in parent}


def test_links_match_brute_force_in_dense_and_sparse_groups(spark):
    rng = random.Random(4)
    signed = lambda h: h - 2**64 if h >= 2**63 else h
    hashes = {signed(rng.getrandbits(64)) for _ in range(100)}
    for flips, n in ((1, 30), (3, 150)):  # the larger group shares its blocks with many
        seed = rng.getrandbits(64)
        hashes |= {signed(seed ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips)))) for _ in range(n)}
    table = spark.createDataFrame([(h,) for h in hashes], "simhash long")
    for bits in (0, 1, 2):
        found = {r.node: r.component for r in connected_components(simhash.link_fingerprints(table, bits)).collect()}
        by_hand = groups_by_hand(hashes, bits)
        least = {}
        for h, root in by_hand.items():
            least[root] = min(h, least.get(root, h))
        assert {h: found.get(h, h) for h in hashes} == {h: least[by_hand[h]] for h in hashes}


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select((F.col("id") * 7 % 301).alias("a"), ((F.col("id") + 1) * 7 % 301).alias("b"))
    assert {(r.component) for r in connected_components(links).collect()} == {0}


def test_near_copies_of_odd_rows(odd, odd_texts, nothing):
    grouped = {r.doc_id: r for r in simhash.group_near_copies(odd).collect()}
    assert [grouped[i].simhash for i in range(4)] == [0] * 4 and grouped[3].component_id == 0
    assert grouped[6].component_id == 5 != grouped[7].component_id
    kept = simhash.drop_near_copies(odd)
    assert kept.columns == odd.columns and {0, 5, 7} <= {r.doc_id for r in kept.collect()} and kept.where("doc_id in (1, 2, 3, 6)").count() == 0
    assert simhash.group_near_copies(nothing).count() == 0
