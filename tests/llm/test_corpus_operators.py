"""Corpus operators against plain Python on small rows with odd cases among them."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact, identifiers, language, licences, mixing, near, quality, substrings, suffixes

SPACED = re.compile("[^\x20\x09-\x0d]+")
PLAIN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def rows():
    """Invented texts: null, empty, blank, very long, copied, nearly copied and sharing a passage."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage, base = text(40), text(120).split()
    texts = [None, "", " \n\t ", "x", text(30_000), "ab " * 300, passage, text(3)]
    texts += [f"{text(20)} {passage} {text(20)}" for _ in range(5)]
    for i in range(25):
        changed = list(base)
        for _ in range(i % 7):
            changed[rng.randrange(len(changed))] = text(1)
        texts.append(" ".join(changed))
    texts += [texts[10], texts[10].replace(" ", "\n"), texts[10].upper(), texts[12]]
    return list(enumerate(texts, start=3))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With extra columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "no", None, 1) for i, t in rows], "doc_id long, text string, id string, score double, copies int").repartition(3)


def result(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_repeated_words_match_brute_force(docs, rows):
    first = {}
    split = {i: SPACED.findall(t or "") for i, t in rows}
    for i, w in sorted(split.items()):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in split.items():
        gone = {x for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for x in range(k, k + 13)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert result(substrings.remove_repeats(docs), "n_words", "n_removed", "kept") == expected
    assert any(n for _, n, _ in expected.values())


def test_suffix_automaton_measures_longest_matches():
    automaton = substrings.SuffixAutomaton()
    for words in ([b"a", b"b", b"a", b"b", b"c"], [b"b", b"b", b"a"]):
        automaton.add(words)
    assert list(automaton.matches([b"b", b"a", b"b", b"b", b"a", b"x", b"c"])) == [1, 2, 3, 2, 3, 0, 1]


def test_repeated_bytes_match_brute_force(docs, rows):
    seen, expected = set(), {}
    for i, t in sorted(rows):
        b = (t or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 99):
            if b[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(b[k : k + 100])
        expected[i] = (len(b), sum(gone), sum(1 for r in bytes(gone).split(b"\0") if r), bytearray(c for c, g in zip(b, gone) if not g))
    assert result(suffixes.remove_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept") == expected


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(docs, rows, weak):
    """Also with a fingerprint that clashes all the time."""
    groups = {}
    for i, t in rows:
        groups.setdefault("".join(SPACED.findall(t or "")), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    found = exact.copies(docs, fingerprint=lambda c: F.length(c).cast("long") % 3) if weak else exact.copies(docs)
    assert result(found, "keep_id", "group_size", "kept", "text_sha256") == expected


def near_expected(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = SPACED.findall(lower(t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_copies_match_brute_force(docs, rows):
    small = [r for r in rows if len(r[1] or "") < 10_000]
    found = near.components(docs.where(F.length(F.coalesce("text", F.lit(""))) < 10_000), size=4)
    assert result(found, "n_shingles", "component_id", "kept") == near_expected(small, 4, 80)


def test_decontamination_matches_brute_force(spark, docs, rows):
    items = [("a", " ".join(PLAIN.findall(rows[6][1])[:15])), ("b", "x"), ("c", ""), ("d", None), ("a", "zz zz"), (None, rows[7][1])]
    windows = {}
    for name, t in items:
        w = PLAIN.findall(lower(t or ""))
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name)
    expected = {}
    for i, t in rows:
        w, hit, names = PLAIN.findall(lower(t or "")), set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= own
        expected[i] = (len(w), sorted(hit), sorted(n for n in names if n))
    table = spark.createDataFrame(items, "item_id string, text string")
    for part_bytes in (1 << 20, 60):  # in one part, and in several
        phrases = decontaminate.load_phrases(table, part_bytes=part_bytes)
        assert result(decontaminate.find(docs, phrases), "n_words", "hit_words", "items") == expected
    cleaned = decontaminate.remove(docs, decontaminate.load_phrases(table))
    assert cleaned.schema == docs.schema
    assert {i for i, (t,) in result(cleaned, "text").items() if t != dict(rows)[i]} == {i for i, (_, hit, _) in expected.items() if hit}


def test_benchmark_in_several_parts(spark):
    """Overlapping passages are cut whole, and rows that share a key or have none stay apart."""
    words = [f"w{i}" for i in range(60)]
    items = spark.createDataFrame([(str(i), " ".join(words[i : i + 14])) for i in range(5, 40, 6)], "item_id string, text string")
    texts = [(1, " ".join(words)), (1, "other " + " ".join(words[5:30])), (None, " ".join(words[20:])), (None, "nothing"), (2, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    whole, parts = decontaminate.load_phrases(items), decontaminate.load_phrases(items, part_bytes=100)
    assert len(whole) == 1 and sum(bool(p.value.windows) for p in parts) > 1
    for run in (decontaminate.remove, decontaminate.find):
        assert sorted(map(repr, run(table, parts).collect())) == sorted(map(repr, run(table, whole).collect()))


def test_identifiers(spark):
    """Addresses and numbers are made up for the test."""
    text = "é mail a.b@c.example.org, 10.0.0.255 or 1.2.3.256; card 4111 1111 1111 1111 (not 4111 1111 1111 1112), +49 (30) 123-4567"
    found = result(identifiers.identify(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")), "spans", "more")
    assert [(s.kind, text[s.start : s.end]) for s in found[1][0]] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert found[2] == found[3] == ([], [])


def test_words_before_tokens_are_found_at_once():
    """Against the plain search, with spaces, quotes and long words of all kinds."""
    rng = random.Random(4)
    parts = ["id:", "Mail", "mail", "=", " ", "  ", "\n", "\u3000", "\u00a0", '"', "'", "é", "İ", "x" * 70, "a.b", "\x1c", "東"]
    marked = np.zeros(identifiers.SLOTS, np.uint8)
    marked[[identifiers._pattern_hash(p) % identifiers.SLOTS for p in ("mail", "for id:", "é")]] = 1
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(12))
        folded = identifiers._folded(text)
        patterns = ((x, identifiers._pattern(folded, x)) for x in identifiers._starts(text))
        want = [x for x, p in patterns if p and marked[identifiers._pattern_hash(p) % identifiers.SLOTS]]
        assert identifiers._after_marked(folded, marked) == want


def test_short_texts_are_searched_together(monkeypatch):
    """Every text gets its own places, and the search runs once for all of a block."""
    texts = ["", "mail a", "b", " mail", "c mail d", "東 mail e:f", "mail", "=g"]
    marked = np.zeros(identifiers.SLOTS, np.uint8)
    marked[[identifiers._pattern_hash(p) % identifiers.SLOTS for p in ("mail", "e:", "=")]] = 1
    want, calls, search = [identifiers._after_marked(t, marked) for t in texts], [], identifiers._after_marked
    assert want == [[], [5], [], [], [7], [7, 9], [], [1]]
    monkeypatch.setattr(identifiers, "_after_marked", lambda *args: calls.append(1) or search(*args))
    assert list(identifiers._after_marked_each(texts, marked)) == want and len(calls) == 1
    assert [t for block in identifiers._blocks(texts * 3) for t in block] == texts * 3 and len(list(identifiers._blocks(texts * 3))) == 1


def test_contexts_discover_identifiers(spark):
    """Most numbers after 'call me' are phone numbers; the made-up local ones are found by their context."""
    texts = [f"please call me +4930{i:07d} today" for i in range(40)] + [f"please call me 0{i:06d} today" for i in range(10)] + ["item 1234567 sold"] * 30
    found = result(identifiers.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "more")
    assert all([s.kind for s in found[i][0]] == ["context-phone"] for i in range(40, 50))
    assert not any(found[i][0] for i in [*range(40), *range(50, 80)])


def test_contexts_discover_identifiers_of_any_form(spark):
    """Made-up addresses: 'write to' is followed by ordinary words too often to be trusted."""
    texts = [f"please mail user{i}@example.org today, or write to u{i}@example.org" for i in range(40)] + ["write to " + "x" * i for i in range(1, 60)]
    texts += ["please mail jane(at)example today", "please mail 42."]
    found = result(identifiers.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "more")
    marked = {texts[i][s.start : s.end]: s.kind for i, (more,) in found.items() for s in more}
    assert marked == {"jane(at)example": "context-email", "42": "context-email"}


def test_licences(spark):
    texts = {1: "The MIT License, mit license", 2: "x\nlicensed under cc BY-NC, 4.0\ny", 3: None, 4: "mit. " + "word " * 500 + "permission granted"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = result(licences.scan(table, licences.order_notices(table, licences.NOTICES)), "n_words", "n_places", "first_word", "last_word", "phrase_labels", "labels")
    assert found[1][:5] == (5, 2, 1, 3, ["mit"])
    assert found[2] == (9, 0, None, None, [], ["cc-by-nc-4.0-notice"])
    assert found[3] == (0, 0, None, None, [], []) and found[4][1:] == (0, None, None, [], [])


def notice_labels(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = result(licences.scan(table, licences.order_notices(table, licences.NOTICES)), "labels")
    return [found[i][0] for i in range(len(texts))]


def test_licence_notices_wrapped_over_lines(spark):
    """Wherever the notice starts in the text, and with comment signs before each line."""
    wrapped = {
        "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files",
        "bsd-notice": "Redistribution and use in source and binary forms, with or without\n"
                      "modification, are permitted provided that the following conditions are met:",
        "mpl-2.0-notice": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
    }
    texts = [(label, "word " * n + "\n# " + notice.replace("\n", "\n# ")) for label, notice in wrapped.items() for n in (0, 15, 35, 60)]
    assert notice_labels(spark, [text for _, text in texts]) == [[label] for label, _ in texts]


def test_notices_of_similar_licences_are_told_apart(spark):
    cases = {
        "He studied at the MIT under Prof Smith and later got a driving license.": [],
        "She worked under the MIT professor and released a license": [],
        "This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n * License": ["gpl", "lgpl-notice"],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": ["agpl-notice", "gpl"],
        "Released under the MIT Licence": ["mit-notice"],
        "Released under the BSD License": [],
        "Released under the MIT License": ["mit", "mit-notice"],
        "Licensed under the Mozilla Public License, Version 2.0": [],
        "Licensed under the Apache License, Version 1.0": ["apache"],
        "Licensed under the Apache License,\nVersion 2.0": ["apache", "apache-2.0-notice"],
        "This work is licensed under the GNU General Public License, version 2\n3 files": ["gpl"],
        "This work is licensed under the GNU General Public License, version 3": ["gpl", "gpl-3.0-notice"],
        "Licensed under CC BY 4.0": [],
        "Licensed under CC BY-NC 4.0": ["cc-by-nc-4.0-notice"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": [],
        "This work is licensed under a Creative Commons Attribution 4.0 International License": ["cc-by-4.0-notice"],
    }
    assert notice_labels(spark, list(cases)) == list(cases.values())


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts over two alphabets; every third good one lacks its language."""
    rng = random.Random(1)

    def text(alphabet):
        return " ".join("".join(rng.choice(alphabet) for _ in range(4)) for _ in range(60))

    rows = [(i, text("aeiounrst" if i % 4 else "хцчшщъыьэ"), None if i % 3 == 0 else "one" if i % 4 else "two", 1) for i in range(200)]
    rows += [(i, "SPAM!! " * rng.randrange(20, 80), "one", 0) for i in range(200, 300)] + [(300, None, "one", 1), (301, "", None, None), (302, "123 !", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_language_of_unlabelled_texts(labelled):
    found = result(language.predict(labelled, language.fit(labelled)), "lang_pred", "score")
    assert all(found[i][0] == ("one" if i % 4 else "two") for i in range(0, 200, 3))
    assert found[300] == found[301] == found[302] == ("und", 0.0)
    assert {x for x, in result(language.predict(labelled, language.fit(labelled.where("false"))), "lang_pred").values()} == {"und"}


def test_rare_languages_stay_in_the_training_sample(labelled):
    model = language.fit(labelled, max_rows=60)
    assert model.classes == ["one", "two"]
    found = result(language.predict(labelled, model), "lang_pred")
    assert all(found[i][0] == ("one" if i % 4 else "two") for i in range(0, 200, 3))
    counts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang").count().orderBy("lang").collect()
    assert np.exp(model.prior) == pytest.approx([c[1] / sum(n for _, n in counts) for c in counts])


def test_quality_separates_labelled_sides(labelled):
    model = quality.fit(labelled, labelled.where("doc_id % 5 <> 0"))
    found = result(quality.score(labelled, model), "score")
    assert all((found[i][0] >= 0.3) == (i < 200) for i in range(0, 300, 5))
    assert found[300] == found[301] == (0.0,)
    kept = quality.keep_good(labelled, model)
    assert kept.schema == labelled.schema and {r.doc_id for r in kept.collect()} == {i for i, (s,) in found.items() if s >= 0.3}


def test_mixing_reaches_targets(labelled):
    found = mixing.weigh(labelled, {"one": 1.0, "two": 3.0}).groupBy("domain").agg(F.sum(F.col("rate") * F.col("n_words")).alias("w"))
    words = {r.domain: r.w for r in found.collect()}
    assert words["two"] / words["one"] == pytest.approx(3, rel=0.01)
    with pytest.raises(ValueError):
        mixing.weigh(labelled, {"three": 1.0})


def test_mixing_keeps_documents_without_or_with_repeated_keys(spark):
    rows = [(None, "ab cd", "x", 7), (None, "ef gh", "x", 8), (1, "ab ef", "x", 9), (1, "cd gh", "x", 9), (2, None, None, 9), (3, "", "x", 9)]
    rows = [(*r, "more", {"a": 1}) for r in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, copies int, `n. words` string, row map<string, int>")
    table = table.select("doc_id", "text", "lang", "`n. words`", "row", "copies")
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    assert sorted(map(str, mixed.collect())) == sorted(str(r) for r in table.withColumn("copies", F.lit(1)).collect())


def test_dropping_copies_keeps_other_texts_under_their_key(spark):
    rows = [(1, "a b"), (2, "ab"), (2, "other"), (None, "c"), (3, "c"), (4, None), (5, " ")]
    left = exact.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in left.collect()} == {(1, "a b"), (2, "other"), (None, "c"), (5, " ")}


def test_empty_table(docs):
    none = docs.where("false")
    phrases = decontaminate.load_phrases(none, "doc_id")
    tables = [substrings.remove_repeats(none), suffixes.remove_repeats(none), exact.copies(none), near.components(none), decontaminate.find(none, phrases),
              identifiers.identify(none), licences.scan(none, licences.order_notices(none, licences.NOTICES)), language.predict(none, language.fit(none, label="id")),
              quality.score(none, quality.fit(none, none, label="copies")), mixing.weigh(none, domain="id")]
    assert [t.count() for t in tables] == [0] * len(tables)
