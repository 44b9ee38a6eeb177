"""Benchmark text, quality rules, licenses and toxicity, on small texts made up for the tests."""

import random
import re

import numpy as np

from tickvault.llm import decontamination, fertility, licenses, toxicity


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def leaks_by_hand(rows, items, width):
    windows = {}
    for item, text in items:
        w = words_of(text)
        n = min(len(w), width)
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    out = []
    for key, text in rows:
        w, hit, found = words_of(text), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if items := windows.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= items
        out.append((key, len(w), sorted(hit), sorted(found)))
    return sorted(out)


def test_benchmark_text_matches_brute_force(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["Tea", "bun,", "É", "9", "a\tb", "of"], k=rng.randint(0, 60)))) for i in range(80)] + [(80, None), (81, "")]
    items = [(i, " ".join(rng.choices(["tea", "Bun", "É!", "9", "a b", "OF"], k=rng.randint(3, 9)))) for i in range(12)] + [(12, "?!"), (13, None), (14, "of")]
    docs, tests = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    by_hand = leaks_by_hand(rows, items, 4)
    assert sum(bool(r[2]) for r in by_hand) > 10

    def found():
        return sorted(tuple(r) for r in decontamination.find_benchmark_text(docs, tests, 4).collect())

    assert found() == by_hand
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 3)  # too many to list
    assert found() == by_hand


def test_contaminated_documents_go_and_spans_can_be_cut(spark, odd, nothing):
    tests = spark.createDataFrame([(1, "quick BROWN fox"), (2, None)], "item_id long, text string")
    kept = decontamination.drop_contaminated(odd, tests)
    assert kept.columns == odd.columns and {5, 6, 7}.isdisjoint(r.doc_id for r in kept.collect()) and kept.where("doc_id < 5").count() == 5
    found = decontamination.find_benchmark_text(odd.drop("n_words").where("doc_id = 7"), tests).join(odd.select("doc_id", "text"), "doc_id")
    assert found.select(decontamination.cut_benchmark_text("text", "hit_words").alias("t")).first().t == "THE jumps over it"
    assert decontamination.find_benchmark_text(nothing, tests).count() == 0
    assert decontamination.find_benchmark_text(odd, tests.limit(0)).where("size(items) > 0").count() == 0


def repeated_by_hand(words, width=8):
    windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    inside = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            inside |= set(range(i, i + width))
    return len(inside)


def test_repeated_words_and_lines():
    rng = random.Random(7)
    for _ in range(200):
        words = [bytes([x]) for x in rng.choices(b"ab", k=rng.randint(0, 40))]
        assert fertility.repeated_words(words) == repeated_by_hand(words)
    assert fertility.repeated_lines("a\n\na\n \nb\na ") == 1


def test_quality_keeps_prose_and_rejects_junk(spark, odd, nothing):
    rng = random.Random(8)
    common = "the of and people water time house light small river morning work under where again between".split()
    prose = [(i, " ".join(rng.choices(common, k=150)), "en") for i in range(200)]
    junk = [(1000 + i, " ".join(w + "%%%&&" for w in rng.choices(common, k=150)), "en") for i in range(5)]
    verdict = {r.doc_id: r.kept for r in fertility.judge(spark.createDataFrame(prose + junk, "doc_id long, text string, lang string")).collect()}
    assert not any(verdict[1000 + i] for i in range(5))
    assert sum(verdict[i] for i in range(200)) > 195
    judged = {r.doc_id: r for r in fertility.judge(odd).collect()}
    assert judged[0].n_words == 0 and judged[0].base_failed and judged[15].base_failed and judged[14].n_dup_lines == 2
    assert fertility.keep_good(odd).columns == odd.columns and fertility.judge(nothing).count() == 0


def test_copies_of_one_text_leave_the_bands_as_they_are(spark):
    rng = random.Random(10)
    words = "a of and tea people water, house lightest small river morning undertaking where again between 1,204 Reykjavik".split()
    prose = [(i, " ".join(rng.choices(words, weights=[rng.random() ** 3 for _ in words], k=150)), "en") for i in range(400)]
    copies = [(1000 + i, prose[0][1], "en") for i in range(800)]

    def kept(rows):
        judged = fertility.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
        return {r.doc_id for r in judged.where("kept and doc_id < 1000").collect()}

    alone = kept(prose)
    assert len(alone) > 300 and kept(prose + copies) == alone


def test_few_texts_are_judged_by_those_of_other_sizes_and_languages(spark):
    rng = random.Random(11)
    common = "the of and people water time house light small river morning work under where again between".split()

    def text(n, end=""):
        return " ".join(w + end for w in rng.choices(common, k=n))

    prose = [(i, text(100 if i % 2 else 200), "en") for i in range(200)]
    rare = [(1000, text(1500), "en"), (1001, text(150), "xx"), (1002, text(1500), None)]
    junk = [(2000, text(3000, "%%%&&"), "en"), (2001, text(300, "%%%&&"), "xx"), (2002, text(3000, "%%%&&"), "yy")]
    judged = fertility.judge(spark.createDataFrame(prose + rare + junk, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.kept for r in judged.where("doc_id >= 1000").collect()} == {r[0]: r[0] < 2000 for r in rare + junk}


def test_templates_accept_only_the_mandatory_wording():
    automaton = licenses.Automaton("may use [and copy] this {2} for any purpose")
    match = lambda t: automaton.match([w.encode() for w in t.split()], 0)
    assert match("may use this for any purpose") == 6
    assert match("may use and copy this fine tool for any purpose now") == 10
    assert match("may use and this for any purpose") is None
    assert match("may use this very fine tool for any purpose") is None


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
    in the documentation and/or other materials provided with the distribution.
 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
    from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


def test_license_texts_count_only_with_all_their_conditions(spark):
    # The altered conditions are made up for the test.
    two = re.sub(r" 3\. .*?permission\.\n", "", BSD, flags=re.S)
    texts = {
        "mit-notice": MIT, "bsd-3-clause-notice": BSD, "bsd-2-clause-notice": two, "isc-notice": ISC,
        "mit-opening": MIT.replace("THE SOFTWARE IS", "The Software shall be used for good, not evil.\nTHE SOFTWARE IS"),
        "bsd-opening": BSD.replace(" 3. ", " 3. Redistributions must be free of charge.\n 4. "), "isc-opening": ISC.split(", provided")[0],
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: [[x.label for x in group] for group in (r.notices, r.openings)] for r in found} == {
        label: [[], [label]] if label.endswith("opening") else [[label], []] for label in texts}


def test_licenses_in_odd_rows(spark, odd, nothing):
    found = {r.doc_id: r for r in licenses.scan_licenses(odd).collect()}
    assert [(p.label, p.start, p.end) for p in found[16].phrases] == [("mit", 3, 5)]
    assert [(p.label, p.start, p.end) for p in found[16].notices] == [("mit-notice", 0, 5)]
    assert found[0].n_words == 0 and found[0].phrases == []
    one = spark.createDataFrame([(1, "MIT License, mit-license; GNU General Public License")], "doc_id long, text string")
    assert [p.start for p in sorted(licenses.scan_licenses(one).first().phrases)] == [5, 0, 2]
    assert licenses.scan_licenses(nothing).count() == 0


def test_toxicity_is_learnt_from_labels(spark, odd, nothing):
    # Made-up insults among made-up syllables.
    rng = random.Random(9)
    syllables, insults = "an en the or in ti on re st ou".split(), ["blorgface", "snotwaffle", "dumbrick"]

    def text(toxic):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(40, 200))]
        for _ in range(5 * toxic):
            words[rng.randrange(len(words))] = rng.choice(insults)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    train = spark.createDataFrame(rows[:600], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(train)
    held_out = spark.createDataFrame(rows[600:], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(held_out, model).collect()}
    right = np.mean([(scores[i] >= 0.3) == bool(label) for i, _, label in rows[600:]])
    assert right > 0.9
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == odd.count()
    assert toxicity.fit_toxicity(train.limit(0)) is None
    assert toxicity.score_toxicity(odd, None).where("score = 0").count() == odd.count()
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_toxicity_is_learnt_in_every_manner_of_speaking():
    # Made-up texts: two groups share no words, and only one toxic text in eight is of the smaller group.
    draw = random.Random(5)
    speech = [(["river", "stone", "lantern", "meadow", "copper", "winter"], ["grumbolt", "snarkwit"]),
              (["quelami", "dorasti", "menuvo", "tirelsa", "bonaqui", "fesolar"], ["zufrekan", "oxtiplem"])]

    def texts(group, n, toxic):
        plain, bad = speech[group]
        return [" ".join(draw.choices(plain, k=60) + draw.choices(bad, k=4 * toxic) + draw.choices(plain, k=20)) for _ in range(n)]

    model = toxicity._fit(texts(0, 140, 1) + texts(1, 20, 1), texts(0, 600, 0) + texts(1, 300, 0))
    for group in (0, 1):
        for toxic in (0, 1):
            found = [toxicity._score(np.array(toxicity._features(t, model.toxic, model.ordinary)), np.array(model.weights)) >= 0.3 for t in texts(group, 40, toxic)]
            assert abs(np.mean(found) - toxic) <= 0.1
