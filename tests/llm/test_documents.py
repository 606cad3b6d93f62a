"""Jobs on documents against brute force, on small texts made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tempest.llm import (
    bpe,
    decontaminate,
    ngram_join,
    pii,
    quality_classifier,
    quality_rules,
    recompression_dedup,
    suffix_dedup,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, name long, shared string"
SPACE = "[^\x20\x09-\x0D]+"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghiéß", k=rng.randint(2, 7))) for _ in range(300)]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage, base = words(70), words(150)
    texts: list[str | None] = [None, "", " \n ", "one", "One", "a b c", "na " * 400, "xy" * 900, "é" * 700]
    texts += [" ".join(base)] * 4 + ["\n".join(base)]
    for k in range(40):
        near = base.copy()
        for at in rng.sample(range(150), k % 9):
            near[at] = f"edit{k}x{at}"
        texts.append(" ".join(near))
        texts.append(" ".join(words(60) + passage + words(40)))
        texts.append(" ".join(words(rng.randint(1, 120))))
    texts.append(" ".join(words(5000) + passage + words(50) + passage))
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # extra columns carry names that the jobs use themselves
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("group_size", [4, 256])
def test_classes_of_near_copies(docs, texts, group_size, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", group_size)
    sets = {}
    for i, text in texts.items():
        w = re.findall(SPACE, (text or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    roots = {i: i for i in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    roots[a] = roots[b] = min(roots[a], roots[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_classes(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), roots[i]) for i in sets}


def test_a_large_family_opens_few_groups(spark, monkeypatch):
    """What a family of near copies costs grows with its size, not with the square."""
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", 8)
    opened, save = [], ngram_join.saved

    def counted(df, name):
        table = save(df, name)
        opened.extend([table.count()] * (name == "opened"))
        return table

    monkeypatch.setattr(ngram_join, "saved", counted)
    base = [f"w{k}" for k in range(200)]
    family = [(i, " ".join(w if k != i else f"edit{i}" for k, w in enumerate(base))) for i in range(160)]
    other = [(1000 + i, " ".join(f"v{i}x{k}" for k in range(50))) for i in range(40)]
    got = ngram_join.ngram_classes(spark.createDataFrame(family + other, "doc_id long, text string"), 4, 85)
    assert Counter(r.component_id for r in got.collect()) == Counter([0] * 160 + [i for i, _ in other])
    assert sum(opened) <= 160


def test_near_misses_do_not_look_for_each_other(spark, monkeypatch):
    """Texts of one origin with too many words of their own to link open no groups."""
    monkeypatch.setattr(ngram_join, "GROUP_SIZE", 8)
    opened, save = [], ngram_join.saved

    def counted(df, name):
        table = save(df, name)
        opened.extend([table.count()] * (name == "opened"))
        return table

    monkeypatch.setattr(ngram_join, "saved", counted)
    rng = random.Random(4)
    texts = []
    for i in range(80):
        edits = {20 * k + rng.randrange(12) for k in range(6)}
        texts.append((i, " ".join(f"edit{i}x{k}" if k in edits else f"w{k}" for k in range(200))))
    got = ngram_join.ngram_classes(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85)
    assert sorted(r.component_id for r in got.collect()) == list(range(80))
    assert opened == [0]


def test_one_of_each_class_stays(spark):
    text, other, third = (" ".join(f"{c}{k}" for k in range(40)) for c in "abc")
    rows = [(1, text), (1, text), (2, text), (3, other), (3, other), (4, None), (None, text), (None, None),
            (5, text), (5, third)]
    got = ngram_join.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(
        [(1, text), (3, other), (4, None), (None, text), (None, None), (5, third)])


def test_repeated_words_of_earlier_documents_go(docs, texts):
    first, expected = {}, {}
    for i, text in texts.items():
        w, gone = re.findall(SPACE, text or ""), set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text)
           for r in recompression_dedup.remove_repeated_words(docs).collect()}
    assert got == expected


def test_repeated_rows_keep_their_words(spark):
    text, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    rows = [(1, text), (1, text), (2, text + " more"), (3, other), (3, other)]
    got = recompression_dedup.remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [
        (1, text), (1, text), (2, "more"), (3, other), (3, other)]


@pytest.mark.parametrize("shard_bytes", [2_000, 2_000_000])
def test_repeated_bytes_go_everywhere(docs, texts, shard_bytes, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[k:k + 400] for b in data.values() for k in range(len(b) - 399))
    expected = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 399):
            if counts[b[k:k + 400]] > 1:
                gone[k:k + 400] = True
        spans = int(np.sum(np.diff(gone.astype(int)) == -1))
        expected[i] = (len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in suffix_dedup.remove_repeated_bytes(docs).collect()}
    assert got == expected


def test_suffix_array_sorts_suffixes():
    data = np.frombuffer(b"abracadabra-abracadabra-banana" * 5, np.uint8)
    order = suffix_dedup.suffix_array(data, len(data))
    whole = data.tobytes()
    assert [whole[i:] for i in order] == sorted(whole[i:] for i in range(len(whole)))


def test_measures_of_quality_rules(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1) for i in texts], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    for i, text in texts.items():
        w, covered = re.findall(SPACE, text or ""), set()
        counts = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        for k in range(len(w) - 2):
            if counts[tuple(w[k:k + 3])] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in (text or "").split("\n") if re.search(SPACE, x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), len(covered))
        assert got[i].n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert got[i].n_dup_lines == len(lines) - len(set(lines))
        assert got[i].base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_counts_of_symbols_and_repeated_lines(spark):
    text = "# a | b\n# a | b\n \n \nc < d > e $5 100%\n# a | b"
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    rows = quality_rules.apply_quality_rules(docs, labels).collect()
    assert [(r.n_symbols, r.n_dup_lines, r.kept) for r in rows] == [(10, 2, False)] * 2


def test_quality_settings_keep_false_rejections_under_the_limit(spark):
    # In "lax" strata, 1 % of good documents exceed the strictest symbol cutoff; in "strict" ones 8 % do,
    # but only 1 % exceed twice that cutoff. "few" has too few labels for any guarantee.
    rng, rows = random.Random(3), []
    for k in range(20):
        for kind, shares in (("lax", (0.01, 0.0)), ("strict", (0.08, 0.01))):
            for _ in range(600):
                draw = rng.random()
                symbols = 25 if draw < shares[1] else 11 if draw < shares[0] else 0
                rows.append((len(rows), f"{kind}{k}", symbols))
    rows += [(len(rows) + k, "few", 0) for k in range(50)]
    measures = spark.createDataFrame(rows, "doc_id long, stratum string, n_symbols long").selectExpr(
        "*", "100L n_words", "0L n_repeat_words", "0L n_dup_lines", "0L n_marks", "500L word_chars", "false base_failed")
    labels = measures.selectExpr("doc_id", "1 quality")
    got = {r.stratum: r.setting for r in quality_rules.guaranteed_settings(measures, labels).collect()}
    assert "few" not in got
    assert {got[f"lax{k}"] for k in range(20)} == {1.0}
    assert {got[f"strict{k}"] for k in range(20)} == {1.25}


def test_benchmark_items_are_found(spark, texts):
    passage = " ".join(texts[len(texts) - 1].split()[5000:5040])
    items = spark.createDataFrame([(1, passage), (2, "never seen words in this corpus at all"), (3, None),
                                   (4, "short"), (1, passage)], "item_id long, text string")
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(docs, items).collect()}
    assert got == {(i, 1) for i, t in texts.items() if t and passage in t}


def test_four_fifths_of_an_item_decide(spark):
    """Parts of items inside long documents, one shingle below the threshold and just at it."""
    sizes = [10, 15, 50, 63, 64, 200]  # shingles of each item
    items = {n: [f"i{n}w{k}" for k in range(n + 4)] for n in sizes}
    filler, rows, expected = [f"f{k}" for k in range(3000)], [], set()
    for n, words in items.items():
        least = -(-n * 4 // 5)
        for shared in (least - 1, least):
            for start in (0, n - shared):  # the start or the end of the item
                if shared == least:
                    expected.add((len(rows), n, n, shared))
                rows.append((len(rows), " ".join(filler + words[start:start + shared + 4] + filler)))
        half = least // 2  # two pieces apart from each other
        expected.add((len(rows), n, n, least))
        rows.append((len(rows), " ".join(words[:half + 4] + filler + words[n - (least - half):])))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = decontaminate.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {tuple(r) for r in found.collect()} == expected


def test_surrogates_are_consistent_and_distinct(spark):
    # Personal data and secrets below are made up for the test.
    mails = [f"user.{k}@mail.example.com" for k in range(300)]
    rows = [(k, f"Write to {m}, or +1 (212) 555-{k:04d}; from 10.1.2.{k % 250}.") for k, m in enumerate(mails)]
    rows += [(900, f"{mails[7]} {mails[7]}"), (901, "Mrs. Anna Smith and Mr. Jones"), (902, None), (903, ""),
             (904, "Version 2.0 of 2024."), (905, 'token = "' + "a1b2c3d4" * 5 + '"')]
    got = {r.doc_id: r for r in pii.replace_pii(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = [got[k].text.split(" ")[2] for k in range(300)]
    assert len(set(new)) == 300 and not set(new) & {m + "," for m in mails}
    assert got[900].text.split() == [new[7].rstrip(",")] * 2
    assert re.fullmatch(r"Mrs\. \w+ \w+ and Mr\. \w+", got[901].text) and "Smith" not in got[901].text
    assert (got[902].text, got[903].text, got[904].text) == (None, "", "Version 2.0 of 2024.")
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', got[905].text) and got[905].n_entities == 1


def test_repeated_rows_get_the_same_surrogates(spark):
    # Personal data below is made up for the test.
    text = "Write to ann@mail.example.com or to bob@mail.example.com today."
    rows = [(1, text), (2, text), (2, text), (2, "Ask bob@mail.example.com first.")]
    got = pii.replace_pii(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    once = next(r for r in got if r.doc_id == 1)
    ann, bob = re.findall(r"\S+@example\.org", once.text)
    assert ann != bob and once.text == f"Write to {ann} or to {bob} today."
    assert sorted((r.text, r.n_entities) for r in got if r.doc_id == 2) == [
        (f"Ask {bob} first.", 1), (once.text, 2), (once.text, 2)]


def test_surrogates_leave_no_letter_and_keep_surnames(spark):
    # Personal data below is made up for the test.
    rows = [(1, "田中@firma.jp", 5), (2, "山田@firma.jp", 5), (3, "Frau Müller", 5), (4, "Frau Ida Müller", 5),
            (5, "Mr Jones", 5), (6, "Mr David Jones", 5), (7, "жанна.é@почта.рф", 5), (8, "Mr Li", 5)]
    found = pii.replace_pii(spark.createDataFrame(rows, "doc_id long, text string, new long"), "k")
    assert found.columns == ["doc_id", "text", "new", "n_entities"]
    got = {r.doc_id: r.text for r in found.collect()}
    for doc_id, text, _ in rows:
        own = text.split("@")[0].split(" ")[-1]
        new = got[doc_id].split("@")[0].split(" ")[-1]
        assert all(a != b for a, b in zip(own, new) if a.isalpha()), (text, new)
    assert got[1] != got[2] and re.fullmatch(r"\w{2}@example\.org", got[1])
    assert got[3].split()[-1] == got[4].split()[-1] and got[5].split()[-1] == got[6].split()[-1]
    assert re.fullmatch(r"[а-я]+\.[a-z]@example\.org", got[7])


def test_people_of_one_surname_stay_apart(spark):
    # Names below are made up for the test.
    people = [f"Mr {a}{b} Jones" for a in ("Al", "Bo", "Cy", "Di") for b in ("an", "en", "in", "on", "un", "ar", "er")]
    got = pii.replace_pii(spark.createDataFrame(list(enumerate(people)), "doc_id long, text string"), "k").collect()
    assert len({r.text for r in got}) == len(people) and len({r.text.split()[-1] for r in got}) == 1


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_ids_match_the_tokenizers_library(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = {1000: "it's <|endoftext|> é🙂\r\n\n  x", 1001: "a" * 700, 1002: "\x1c\x85 　 d"}
    more = spark.createDataFrame([(i, t, "en", 1, "x") for i, t in odd.items()], SCHEMA)
    for row in bpe.encode_and_decode(docs.union(more)).collect():
        text = {**texts, **odd}[row.doc_id] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_quality_classifier_tells_junk_from_prose(spark):
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(80)) for _ in range(150)]
    junk = [re.sub(r"(\w+)", r"\1###", p) for p in prose[:20]] + ["spam " * 80] * 10 + [p.upper() + "!" for p in prose[:10]]
    docs = spark.createDataFrame(list(enumerate(prose + junk + ["", None])), "doc_id int, text string")
    got = {r.doc_id: r.accepted for r in quality_classifier.quality_scores(docs).collect()}
    assert all(got[i] for i in range(150)) and got[190] and got[191]
    assert sum(got[i] for i in range(150, 190)) <= 2


def test_quality_scores_do_not_depend_on_row_order(spark):
    # each text begins with the word that the one before it ends with
    texts = [f"same {' '.join(f'w{i}x{k}' for k in range(20))} same" for i in range(60)]
    scores = [{r.doc_id: r.quality for r in quality_classifier.quality_scores(
        spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).collect()}
        for rows in (list(enumerate(texts)), list(enumerate(texts))[::-1])]
    assert scores[0] == pytest.approx(scores[1])


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for k in range(600):
        words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(60)]
        if k % 5 == 0:
            words[::20] = rng.sample(["insulta", "insultb", "insultc", "insultd"], 3)
        rows.append((k, " ".join(words), int(k % 5 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:400], "doc_id int, text string, toxic int"))
    scored = toxicity.score_toxicity(spark.createDataFrame(rows[400:] + [(-1, None, 0)], "doc_id int, text string, toxic int"), model)
    got = scored.collect()
    assert sum((r.score >= toxicity.THRESHOLD) != (r.toxic == 1) for r in got) <= 2


def test_toxicity_learns_which_terms_go_together(spark):
    """No weights of single words can tell these pairs apart: each class has every word once."""
    counts = {("amber", "birch", 1): 300, ("cedar", "delta", 1): 300, ("amber", "delta", 0): 100,
              ("cedar", "birch", 0): 100, ("plain", "words", 0): 800}
    rows = [(f"{a} {b}", label) for (a, b, label), n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    pairs = spark.createDataFrame([(f"{a} {b}", label) for a, b, label in counts], "text string, toxic int")
    scored = toxicity.score_toxicity(pairs, toxicity.fit_toxicity(docs)).collect()
    assert min(r.score for r in scored if r.toxic) > 0.7 > 0.3 > max(r.score for r in scored if not r.toxic)


@pytest.mark.parametrize("filler", [None, "a b c d e"])
def test_toxicity_trains_on_a_fair_sample(spark, filler, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 200)
    rows = [(k, filler if k % 2 else f"word{k} text", int(k % 10 == 0)) for k in range(4000)]
    sample = toxicity.training_sample(spark.createDataFrame(rows, "doc_id int, text string, toxic int")).collect()
    assert 140 < len(sample) < 260
    assert sum(r.text == filler for r in sample) < 140


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [ngram_join.ngram_classes(empty), recompression_dedup.remove_repeated_words(empty),
               suffix_dedup.remove_repeated_bytes(empty), pii.replace_pii(empty, "k"),
               decontaminate.find_contamination(empty, items), quality_classifier.quality_scores(empty),
               quality_rules.apply_quality_rules(empty, labels),
               toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty.join(labels, "doc_id")))]
    assert [r.count() for r in results] == [0] * len(results)
