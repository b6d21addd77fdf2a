"""Personal data, source divergence and vector codes against plain Python versions."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from cohortlens.llm import codebooks, divergence, personal_data
from cohortlens.llm.transducer import Transducer
from tests.llm.rows import ODD, documents, empty, prose


def test_transducer_numbers_terms_in_order():
    terms = sorted({w.encode() for w in prose(3, 300).lower().split()} | {b"a", "ähre".encode(), "é".encode()})
    made = Transducer.of(terms)
    made = Transducer.load(made.parts(), made.terms)
    assert made.terms == len(terms) and [made.term(i) for i in range(len(terms))] == terms
    asked = [*terms, b"", b"zzz", terms[3] + b"x", terms[5][:-1]]
    data, ends = np.frombuffer(b"".join(asked), np.uint8), np.cumsum([len(t) for t in asked])
    known = {t: i for i, t in enumerate(terms)}
    assert made.ordinals(data, np.concatenate([[0], ends[:-1]]), ends).tolist() == [known.get(t, -1) for t in asked]


def plain_audit(rows, min_docs, top):
    """Every share and distance from its definition."""
    docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        text, lang, source = ((row[k] or "") for k in ("text", "lang", "source"))
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sources[lang].add(source)
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
    found, apart = set(), lambda p, q: (p - q) ** 2 // q
    for lang, names in sources.items():
        kept = sorted((t for t, n in docs[lang].items() if n >= min_docs), key=str.encode)

        def shares(counts, kept=kept):
            return [1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept]

        own, usual = {s: shares(uses[lang, s]) for s in names}, shares(sum((uses[lang, s] for s in names), Counter()))
        for s in names:
            pairs = sorted((-sum(map(apart, own[s], own[o])), o.encode(), o) for o in names if o != s)
            terms = sorted((-apart(p, q), t.encode(), t) for t, p, q in zip(kept, own[s], usual) if uses[lang, s][t] and p > q)[:top]
            found |= {(lang, s, part, o, -v, i) for part, ranked in (("pair", pairs), ("term", terms)) for i, (v, _, o) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("split", [False, True])
@empty
def test_audit_matches_plain_python(spark, monkeypatch, texts, split):
    if split:
        # many small transducers, several rounds of them, and blocks and tiles that end inside the vocabulary
        for name, size in (("TERMS", 7), ("HELD", 900), ("BLOCK", 5), ("TILE", 2)):
            monkeypatch.setattr(divergence, name, size)
    docs = documents(spark, texts and [*texts, *(prose(i % 9, 4) + " Ähre ÄHRE" for i in range(25))], extra=True)
    got = divergence.audit(docs, top=12).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_audit(docs.collect(), 3, 12)


def plain_codes(rows):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    steps = np.array([[math.floor(1024 * x) for x in r[1]] for r in kept])
    codes, errors, books = [], 0, []
    for part in np.split(steps, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            for entry in set(nearest) if turn < 4 else ():
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
        books.append(book)
    digest = sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return {(r[0], bytes(c), e) for r, c, e in zip(kept, np.stack(codes, axis=1).tolist(), errors.tolist())}, digest


def test_codes_match_plain_python(spark):
    rng = np.random.default_rng(4)
    # few distinct values make many ties, and some vectors repeat
    x = rng.choice([-0.5, -0.25, 0.0, 0.125, 0.3], size=(700, 16))
    x[300:400] = x[300]
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [float("inf")] * 16)]
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(700), x)] + odd
    table = spark.createDataFrame([(*r, i % 3 or None, 0) for i, r in enumerate(rows)], "vec_id long, embedding array<double>, label int, v int")
    codes, books = codebooks.compress(table)
    want, digest = plain_codes(rows)
    assert {(r.vec_id, bytes(r.code), r.error) for r in codes.collect()} == want
    assert codebooks.digest(books) == digest
    assert codebooks.compress(table.limit(0))[0].count() == 0


def test_tree_rules_out_most_entries():
    rng = np.random.default_rng(1)
    points = (1000 * (rng.integers(0, 12, (256, 1)) + 0.02 * rng.normal(size=(256, 8)))).round()
    tree, queries = codebooks.Node(points, np.arange(256)), points[rng.integers(0, 256, 500)] + 3
    compared, whole = 0, codebooks.squared

    def counted(a, b):
        nonlocal compared
        compared += len(a) * len(b)
        return whole(a, b)

    codebooks.squared = counted
    try:
        found = codebooks.assign(queries, tree)
    finally:
        codebooks.squared = whole
    assert (found.entry == whole(queries, points).argmin(axis=1)).all()
    assert compared < 0.5 * len(queries) * len(points)


def _is_card(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The patterns as plain regular expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and _is_card(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, check) in rules.items() for m in re.finditer(pattern, text) if check(m)]


def test_patterns_match_plain_expressions():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a@@..--1 +2(") for _ in range(rng.randint(1, 24)))
        assert personal_data.pattern_spans(text) == plain_spans(text)
    # runs that make careless patterns try every start
    for text in ("1" * 300_000, "a" * 300_000, "@" * 300_000, "1." * 150_000, "+1 " * 100_000):
        personal_data.pattern_spans(text)


def test_model_finds_what_patterns_miss(spark):
    # all people, numbers and addresses are made up
    texts = {
        "Des +1 (826) 555-4081 190.137.223.204 de la": {"+1 (826) 555-4081"},
        "Dear Mr. Walter, we wrote.": {"Walter"},
        "Konto DE89 3704 0044 0532 0130 00 bei der Bank": {"DE89 3704 0044 0532 0130 00"},
        "Call (312) 555-0175 today": {"(312) 555-0175"},
        "The Board met in Paris. Then it left for Rome.": set(),
        "Version 2.10.3 came out in 2024.": set(),
    }
    rows = personal_data.find(documents(spark, [*texts, *ODD], extra=True)).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + len(ODD)
    for row, (text, wanted) in zip(rows, texts.items()):
        assert {text[s.start : s.end] for s in row.spans if not s.by_pattern} == wanted, text
    assert not any(row.spans for row in rows[len(texts) :])
    assert personal_data.find(documents(spark, [])).count() == 0


def test_model_finds_numbers_and_names_that_it_was_not_trained_on(spark):
    # the marked sentences with other made-up numbers and names
    names, model = ["Quentin", "Zofia", "Yamada", "Fischer", "Oduya"], personal_data.train(personal_data.marked_sentences(spark))
    texts, true = [], set()
    for i, (text, spans) in enumerate(personal_data.marked_sentences(spark).collect()):
        out, at = "", 0
        for kind, start, end in spans:
            value = text[start:end]
            if kind == "phone":
                value = "".join(str((int(c) * 7 + 3) % 10) if c.isdigit() else c for c in value)
            if kind == "name":
                value = " ".join(names[(i + j) % 5] for j in range(len(value.split())))
            out += text[at:start] + value
            at = end
            if kind in ("phone", "name"):
                true.add((i, kind, len(out) - len(value), len(out)))
        texts.append(out + text[at:])
    found = {span for span in model.spans(texts) if span[1] in ("phone", "name")}
    assert len(true) > 50 and len(found & true) >= 0.9 * len(true) and len(found - true) <= 0.1 * len(true)
