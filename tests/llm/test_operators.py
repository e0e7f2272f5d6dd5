"""The text operators on rows made up for the tests, against plain Python or the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from cellcast.llm import bpe, fingerprints, html_text, license_scan, mixing, near_duplicates, personal_data
from cellcast.llm import quality_rules, token_counts

SCHEMA = "doc_id long, text string, source string, kept string, n_tokens string"
WORDS = [f"word{i}" for i in range(400)] + "the of and to in is that it for was".split() * 20


def prose(seed: int, n: int) -> str:
    """Invented text of n words."""
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts() -> list:
    """NULL, empty, blank, one word, odd characters, very long, and a repeated text."""
    return [None, "", " \t\n", "one", "ΣΑΣ İx don't 12.5 <|endoftext|>é\x1cb\n漢字 🙂", prose(1, 20_000), prose(2, 80), prose(2, 80)]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    """The odd texts with clashing extra columns, one row twice, and a NULL source."""
    rows = [(i, t, ["a", "b", None][i % 3], "x", "y") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).cache()


@pytest.fixture(scope="module")
def word_bpe() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(df, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in df.collect()}


def repeated_words(text: str) -> int:
    parts = text.encode().split()
    runs = [tuple(parts[i : i + 3]) for i in range(len(parts) - 2)]
    return len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)})


def test_quality_rules_count_like_plain_python(spark):
    texts = [None, "", "a b c a b c", "a a a a", "x\nx\n y\n\n\nx", prose(3, 300), prose(4, 60) + " ## $$ " + prose(4, 60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(quality_rules.apply_rules(df), "n_words", "n_repeat_words", "n_dup_lines", "n_symbols")
    lines = [0, 0, 0, 0, 2, 0, 0]
    for i, text in enumerate(texts):
        text = text or ""
        assert got[i] == (len(text.split()), repeated_words(text), lines[i], sum(c in "#*$%&|<>" for c in text))


def test_quality_verdict_stays_cheap_and_equal_behind_a_filter(docs):
    judged = quality_rules.apply_rules(docs)
    kept = {row["doc_id"] for row in judged.collect() if row["kept"]}
    assert {row["doc_id"] for row in judged.where("kept").select("doc_id").collect()} == kept


def test_token_counts_equal_the_library_and_are_cached(docs, odd_texts, word_bpe, scratch):
    library = Tokenizer.from_file(word_bpe)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(odd_texts)}
    for _ in range(2):
        counted = token_counts.count_tokens(docs, word_bpe, cache_path=f"{scratch}/cache", white_space_dropped=True)
        assert by_id(counted, "n_bytes", "n_tokens") == want
    stored = docs.sparkSession.read.parquet(f"{scratch}/cache")
    assert stored.count() == stored.select("content").distinct().count()


def test_bpe_equals_the_library(docs, odd_texts, word_bpe):
    library = Tokenizer.from_file(word_bpe)
    got = by_id(bpe.encode_and_decode(docs, word_bpe), "token_ids", "decoded")
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))


def test_near_duplicates_equal_brute_force(spark):
    base = prose(5, 200).split()
    texts = [None, "", "one two", "ONE  two"]
    for i in range(25):
        changed = list(base)
        for at in random.Random(i).sample(range(200), i % 9):
            changed[at] = f"new{i}-{at}"
        texts.append(" ".join(changed))
    texts += [prose(100 + i, 150) for i in range(10)]
    sets = []
    for text in texts:
        parts = (text or "").lower().split()
        sets.append({tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicates(df), "n_shingles", "component_id", "kept")
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.drop_near_duplicates(df.unionAll(df)).count() == len(set(group))


def test_near_duplicates_in_a_large_group_dealt_over_small_cells(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", 5)
    monkeypatch.setattr(near_duplicates, "PARTNERS", 1)
    base, choose = prose(50, 200).split(), random.Random(50)
    texts = []
    for i in range(80):
        words = list(base)
        for at in choose.sample(range(200), 2 + i % 7):
            words[at] = f"edit{i}x{at}"
        texts.append(" ".join(words))
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if 100 * len(one & two) >= 75 * len(one | two) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))
    assert 1 < len(set(group)) < len(texts)


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 20 + i % 30), ["a", "a", "a", "b", None][i % 5]) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, rows_per_range=100).collect()
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - target) <= 50
        assert all(r["taken"] <= 3 * r["size"] for r in own) and target <= 3 * own[0]["source_size"] + 1e-6
    assert sorted(mixing.mix_sources(df, rows_per_range=100).collect()) == sorted(mixed)


def test_licenses_are_found_and_prose_is_not(spark):
    texts = [prose(1, 50) + "\nLICENSED!! under the Apache License,  Version 2.0", "the license of the work", None, "All rights reserved."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(license_scan.scan_licenses(df), "licenses") == {0: (["Apache-2.0"],), 1: ([],), 2: ([],), 3: (["Proprietary"],)}


def test_licenses_are_found_across_and_within_lines(spark):
    def wrapped(text: str, width: int = 9) -> str:
        parts = text.split()
        return "\n".join(" * " + " ".join(parts[i : i + width]) for i in range(0, len(parts), width))

    mit, gpl = (max((t.text for t in license_scan.TEMPLATES if t.license == name), key=len) for name in ("MIT", "GPL-3.0-or-later"))
    texts = [
        f"{prose(1, 300)}\n{wrapped(mit)}\n{prose(2, 300)}",
        f"{prose(3, 300)} {wrapped(gpl)} {prose(4, 300)}\n{wrapped(mit, 7)}",
        f"{prose(5, 300)}\nCopyright 2020 Foo Inc. All rights reserved.",
        f"{prose(6, 90)}. This project is licensed under the terms of the MIT license. {prose(7, 90)}",
        f"{prose(8, 90)}\nThis work is licensed under the GNU General Public License,\nversion 3.\n{prose(9, 90)}",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = by_id(license_scan.scan_licenses(df), "notices")
    found = [[notice["license"] for notice in rows[i][0]] for i in range(5)]
    assert found == [["MIT"], ["GPL-3.0-or-later", "MIT"], ["Proprietary"], ["MIT"], ["GPL-3.0"]]


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>x</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1><p>First  <b>bold</b> line.<br>Next"
        "<p>Yes.<div class=comments><p>Nice post!</p></div></article><footer>&copy; me</footer>"
    )
    df = spark.createDataFrame([(0, page), (1, None), (2, "")], "doc_id long, html string")
    assert by_id(html_text.extract_text(df), "text") == {0: ("A & B First bold line. Next Yes.",), 1: ("",), 2: ("",)}


def test_page_text_with_mixed_class_names_or_an_open_head(spark):
    rest = "<p>First line of the story.</p><p>And a second one.</p>"
    comments = "<div class='article-comments'><p>Nice post!</p></div><footer><a href=/>Home</a></footer>"
    pages = [
        f"<html><head><title>T</title></head><body><article class='post comments-open'>{rest}</article>{comments}",
        f"<html><head><title>T</title></head><body><main class='content no-sidebar'>{rest}</main>{comments}",
        f"<html><head><title>T</title><meta charset=utf-8><body><article>{rest}</article>{comments}",
        f"<head><title>T</title><noscript><img src=x></noscript><link href=y><article>{rest}</article>{comments}",
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "doc_id long, html string")
    assert {text for (text,) in by_id(html_text.extract_text(df), "text").values()} == {"First line of the story. And a second one."}


def test_fingerprints_survive_edits(spark):
    texts = [" ".join(f"t{random.Random(i * 1000 + k).randrange(4000)}" for k in range(200)) for i in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = fingerprints.learn_lexicon(df)
    marks = [fingerprints.fingerprint(t, lexicon) for t in texts]
    near = [fingerprints.likeness(m, fingerprints.fingerprint(t[: len(t) * 9 // 10], lexicon)) for m, t in zip(marks, texts)]
    other = [fingerprints.likeness(a, b) for a, b in zip(marks, marks[1:])]
    assert sum(near) / len(near) > 0.5 > 0.1 > sum(other) / len(other)
    assert fingerprints.fingerprint("", lexicon) == fingerprints.fingerprint("", lexicon)


def test_fingerprints_survive_edits_of_long_texts():
    lexicon = fingerprints.distinct_terms(" ".join(f"t{i}" for i in range(40_000)))
    for length in (50, 500, 5000):
        texts = [" ".join(f"t{random.Random(i * 10_000 + k).randrange(40_000)}" for k in range(length)) for i in range(30)]
        edited = [a[: len(a) * 3 // 4] + b[: len(b) // 4] for a, b in zip(texts, texts[1:])]
        marks = [fingerprints.fingerprint(text, lexicon) for text in texts]
        near = [fingerprints.likeness(m, fingerprints.fingerprint(text, lexicon)) for m, text in zip(marks, edited)]
        other = [fingerprints.likeness(a, b) for a, b in zip(marks, marks[1:])]
        assert sum(near) / len(near) > 0.35 and min(near) > 0 and sum(other) / len(other) < 0.1


def test_personal_data_keeps_pattern_finds_and_adds_unusual_forms(spark):
    # All addresses and numbers here are made up for the test.
    texts = [f"call +1 ({200 + i}) 555-{1000 + i} or a.b{i}@mail.example.com from 10.0.{i}.7 now" for i in range(60)]
    texts += ["call (499) 555-6503 now", "nothing here", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(df).collect()}
    assert [s["kind"] for s in rows[0]["base_spans"]] == ["phone", "email", "ip"]
    assert rows[0]["redacted"] == "call <phone> or <email> from <ip> now"
    assert [s["kind"] for s in rows[60]["spans"]] == ["phone"] and not rows[60]["base_spans"]
    assert rows[61]["redacted"] == "nothing here" and rows[62]["redacted"] is None


def test_personal_data_of_unusual_form_is_found_beside_pattern_finds():
    # All addresses and numbers here are made up for the test.
    known = [f"+1 ({200 + i}) 555-{1000 + i}" for i in range(60)] + [f"a.b{i}@mail.example.com" for i in range(60)]
    weights = personal_data.fit_weights(known)
    for between in (" ", "\n", ", ", ","):
        text = between.join(["a.b@mail.example.com", "(499) 555-6503", "10.0.0.7", "(499) 555-6504", "+1 (201) 555-1001"])
        base, spans = personal_data.all_spans(text, weights)
        assert [kind for _, _, kind in base] == ["email", "ip", "phone"]
        assert [text[start:end] for start, end, kind in spans if kind == "phone"] == [
            "(499) 555-6503", "(499) 555-6504", "+1 (201) 555-1001"
        ]


def test_phone_numbers_in_many_groups_are_found_whole():
    # All addresses and numbers here are made up for the test.
    known = [f"+1 ({200 + i}) 555-{1000 + i}" for i in range(60)] + [f"a.b{i}@mail.example.com" for i in range(60)]
    weights = personal_data.fit_weights(known + [f"{1900 + i} 12 {i}" for i in range(60)])
    for number in ("06 12 34 56 78", "01 98 76 54 32"):
        for text in (number, f"ou {number}, merci", f"a.b@mail.example.com {number}"):
            spans = personal_data.all_spans(text, weights)[1]
            assert [text[start:end] for start, end, kind in spans if kind == "phone"] == [number]
    for row in ("2011 2012 2013 2014", "21 43 65 87 19 20 32", "150 250 350 450\n550 650 750 850"):
        assert personal_data.all_spans(row, weights) == ([], [])
