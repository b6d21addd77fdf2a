"""Text measures, licences, passages, tokens and near duplicates against plain Python versions."""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import bpe, licenses, near_duplicates, passages, quality
from tests.llm.rows import ODD, WORDS, documents, empty, prose


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    grams = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


@empty
def test_quality_counts(spark, texts):
    texts = texts and [*texts, "a b\na b\n\nc a b c a b", "## é|é ##\r\n## é|é ##"]
    got = by_id(quality.judge(documents(spark, texts, extra=True)))
    assert len(got) == len(texts)
    for i, text in enumerate(texts, 1):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_quality_keeps_prose_and_drops_symbols(spark):
    clean = [prose(i, 15) for i in range(40)]
    noisy = [" ".join("#$%" for _ in t.split()) + " " + t for t in clean[:4]]
    docs = documents(spark, clean + noisy)
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(1, 41))


def plain_licenses(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    at = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({label for _, label in at}))


@empty
def test_license_base_phrases(spark, texts):
    texts = texts and [*texts, "cc by cc by", "(MIT License)", "xmit license", "mit license " * 500, "GNU general-public LICENSE and Apache\nLicense"]
    got = by_id(licenses.scan_licenses(documents(spark, texts, extra=True)))
    assert {i: tuple(got[i])[1:6] for i in got} == {i: plain_licenses(t) for i, t in enumerate(texts, 1)}


@pytest.mark.parametrize(
    "text, labels",
    [
        ("GNU Lesser General Public License, version 2.1", "lgpl-2.1"),
        ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
        ("licensed under CC-BY-NC-SA 4.0 or the Mozilla Public License 2.0", "cc-by,cc-by-nc-sa-4.0,mpl-2.0"),
        ("3-clause BSD license; Eclipse Public License", "bsd-3-clause,epl"),
        ("a license to fish", ""),
        ("Apache 2.0 license", "apache-2.0"),
        ("Released under Apache-2.0.", "apache-2.0"),
        ("Apache 2.0.1 is a web server", ""),
        ("The code is MIT licensed", "mit"),
        ("BSD-3-Clause", "bsd-3-clause"),
        ("see https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa-4.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", "bsd"),
        ("Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa-4.0"),
        ("Written by us. Creative Commons Attribution-ShareAlike 3.0", "cc-by-sa-3.0"),
        ("under a Creative Commons Attribution License", "cc-by"),
        ("Creative Commons Attribution-NonCommercial 4.0; Creative Commons Attribution-NoDerivs 2.0", "cc-by-nc-4.0,cc-by-nd-2.0"),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International", "cc-by-nc-nd-4.0"),
        ("Expat License", "mit"),
        ("released under GPLv3, LGPLv2.1+ or AGPL-3.0", "agpl-3.0,gpl-3.0,lgpl-2.1"),
        ("GNU GPLv2 2007", "gpl"),
    ],
)
def test_license_versions_suppress_bare_names(spark, text, labels):
    row = licenses.scan_licenses(documents(spark, [text])).first()
    assert row.labels == labels
    assert (row.score > 0) == bool(labels)


def examples(pattern):
    """Every text that a licence pattern stands for."""
    group = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|([^()])\?", pattern)
    if not group:
        return {pattern}
    choices = group[1].split("|") if group[1] is not None else list(group[3] or group[4])
    if group[2] or group[4]:
        choices.append("")
    return set().union(*(examples(pattern[: group.start()] + c + pattern[group.end() :]) for c in choices))


def test_license_keywords_let_their_patterns_through():
    for _, _, label, keyword, pattern in licenses.rules():
        plain = re.sub(r"\(\?(?:<=|=|!)[^()]*\)", "", pattern).replace(f"(?:{licenses.GRANT})?", "").replace(licenses.GRANT, "licensed under ")
        for text in examples(plain):
            assert re.search(pattern, f" {text} "), (label, text)
            assert keyword in text.split() and re.search(licenses.KEYWORDS, text), (label, text)


def plain_components(texts, width, percent):
    sets = {}
    for i, text in enumerate(texts, 1):
        words = words_of(lowered(text))
        sets[i] = {tuple(words[j : j + width]) for j in range(max(len(words) - width, 0) + 1)} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    texts = list(ODD)
    for seed in range(12):
        words = prose(seed, 12).split()
        for edits in range(5):
            # chains of edits, so that some members of a group link only through others
            words[7 * edits + seed] = f"edit{edits}"
            texts.append(" ".join(words))
    got = by_id(near_duplicates.near_duplicates(documents(spark, texts, extra=True), width, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == plain_components(texts, width, percent)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


@empty
def test_passages_leave_unique_text(spark, texts):
    got = by_id(passages.remove_repeats(documents(spark, texts, extra=True)))
    assert len(got) == len(texts)
    if texts:
        assert got[1].text is None and got[7].text == got[8].text == "same words here"
        assert got[11].text == ODD[10] and not got[12].text and got[13].text == ODD[12]


def test_repeated_passage_is_cut_once(spark):
    shared = prose(99, 9)
    texts = [f"{prose(1, 6)}\n{shared}\n{prose(2, 3)}", prose(3, 8), f"Tést {prose(4, 4)} {shared} {prose(5, 5)}"]
    got = by_id(passages.remove_repeats(documents(spark, texts)))
    assert got[1].text == texts[0] and got[2].text == texts[1]
    assert shared not in got[3].text and got[3].text.startswith("Tést") and got[3].text.endswith(prose(5, 5))
    rest, at = "", 0
    for span in got[3].removed:
        rest, at = rest + texts[2][at : span.start], span.end
    assert rest + texts[2][at:] == got[3].text


def test_passage_from_mid_sentence_is_cut_whole(spark):
    # made-up passages: the middle of one long sentence, set into other sentences and into text without any marks
    shared = " ".join(WORDS[(7 * i * i + i) % 64] for i in range(30))
    texts = [f"{prose(1, 6)} First {shared} here. {prose(2, 3)}", f"{prose(3, 8)} Second {shared} there, {prose(4, 5)}", f"third {shared.upper()}\nend"]
    got = by_id(passages.remove_repeats(documents(spark, texts)))
    assert got[1].text == texts[0]
    assert got[2].text == f"{prose(3, 8)} Second there, {prose(4, 5)}" and got[2].words_removed == 30
    assert got[3].text == "third end"


def test_short_lines_go_once_many_documents_hold_them(spark):
    # made-up page footers: one that 20 documents hold, one that 19 hold, and one too short to tell from chance
    common, rare, short = "All rights stay with us", "Tell a friend about this page", "See you soon"
    texts = [f"{prose(i, 3)}\n{common.upper() if i % 2 else common}\n{rare if i else common}\n{short}" for i in range(20)]
    got = by_id(passages.remove_repeats(documents(spark, texts).withColumn("removed", F.lit(0)), common=20))
    assert got[1].text == texts[0]
    for i in range(1, 20):
        assert got[i + 1].text == f"{prose(i, 3)}\n{rare}\n{short}" and got[i + 1].words_removed == 5
    for common in (None, 21):
        assert all(r.text == texts[i - 1] for i, r in by_id(passages.remove_repeats(documents(spark, texts), common=common)).items())


def plain_repeats(texts, size):
    """The words of each text that no earlier text holds in a run of ``size`` words."""
    seen, kept = set(), []
    for text in texts:
        words = lowered(text).split()
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + size)}
        seen.update(runs)
        kept.append([w for i, w in enumerate(words) if i not in gone])
    return kept


def test_passages_match_all_runs(spark):
    source = prose(50, 60).split()
    texts = [" ".join([*prose(i, 3).split(), *source[11 * i : 11 * i + 20 + 3 * i], *prose(90 + i, 3).split()]) for i in range(24)]
    got = by_id(passages.remove_repeats(documents(spark, texts)))
    assert [lowered(got[i].text).split() for i in range(1, 25)] == plain_repeats(texts, 25)


def test_tokens_equal_the_library(spark):
    texts = [*ODD, "ΑΣ ΣΑΣ İK", "<|endoftext|>x y<|startoftext|>", "é ́a b\x85c", "ab" * 900, "don't 12a34 中文字", "​x"]
    library = Tokenizer.from_file(bpe.default_vocabulary())
    library.no_truncation()
    library.no_padding()
    got = by_id(bpe.decode(bpe.encode(documents(spark, texts, extra=True))))
    for i, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids
        assert got[i].text == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(documents(spark, [])).count() == 0
