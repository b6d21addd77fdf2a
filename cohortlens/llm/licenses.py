"""Licence mentions in documents, found by ordered signature rules.

A table of licences gives several hundred patterns: for each licence and version its
identifier tag, its name with the version, a grant under it, and its bare name.  Only
texts that hold one of a few keywords are matched at all, and each pattern only where
its own keyword stands.  Where detections overlap, one that lies wholly inside another
of the same or a higher priority is dropped, so "GNU Lesser General Public License 2.1"
isn't also reported as the bare name.

Everything runs as Spark SQL expressions; text leaves its row only for the few documents
that hold a keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that are always looked for, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_NC, _ND, _SA = "non ?commercial", "no ?deriv(?:ative|atives|s)?(?: works)?", "share ?alike"


def _commons(*terms: str) -> str:
    """A Creative Commons licence written out, with any of ``terms`` after the attribution."""
    return f"creative commons (?:{'|'.join(terms)})(?: licen[cs]e)?"


#: Licences as (label, keyword, pattern of the name in lower-case words, versions).  The
#: keyword is a word that every text of the pattern holds, so other names have rows of their own.
LICENSES = (
    ("afl", "academic", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[cs]e|gpl)", "1.0 3.0"),
    ("agpl", "agpl", "(?:gnu )?agpl", "1.0 3.0"),
    ("apache", "apache", "apache(?: software)? licen[cs]e", "1.0 1.1 2.0"),
    ("apsl", "apple", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("bsd", "bsd", "(?:new |modified |simplified |revised )?bsd(?: style)? licen[cs]e", "0-clause 2-clause 3-clause 4-clause"),
    ("bsl", "boost", "boost software licen[cs]e", "1.0"),
    ("busl", "business", "business source licen[cs]e", "1.0 1.1"),
    ("cc0", "cc0", "(?:creative commons )?cc0", "1.0"),
    ("cc-by", "by", "cc by", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "nc", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "nd", "cc by nc nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "sa", "cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "nd", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "sa", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by", "commons", _commons("attribution", "by"), "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "commons", _commons(f"attribution {_NC}", "by nc"), "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "commons", _commons(f"attribution {_NC} {_ND}", f"attribution {_ND} {_NC}", "by nc nd", "by nd nc"), "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "commons", _commons(f"attribution {_NC} {_SA}", "by nc sa"), "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "commons", _commons(f"attribution {_ND}", "by nd"), "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "commons", _commons(f"attribution {_SA}", "by sa"), "1.0 2.0 2.5 3.0 4.0"),
    ("cddl", "development", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("cecill", "cecill", "cecill(?: free software)? licen[cs]e", "1.0 1.1 2.0 2.1"),
    ("cpl", "common", "common public licen[cs]e", "1.0"),
    ("ecl", "educational", "educational community licen[cs]e", "1.0 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("gpl", "gpl", "(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("gpl", "general", "(?:gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("isc", "isc", "isc licen[cs]e", ""),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("lgpl", "gpl", "(?:gnu )?(?:lesser|library) gpl", "2.0 2.1 3.0"),
    ("lgpl", "general", "(?:gnu )?(?:lesser|library) general public licen[cs]e", "2.0 2.1 3.0"),
    ("lppl", "latex", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("mit", "mit", "mit(?: x11)? licen[cs]e", ""),
    ("mit", "expat", "expat(?: x11)? licen[cs]e", ""),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", ""),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[cs]e", ""),
    ("odbl", "database", "open(?: data commons)? database licen[cs]e", "1.0"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("osl", "open", "open software licen[cs]e", "1.0 1.1 2.0 2.1 3.0"),
    ("php", "php", "php licen[cs]e", "3.0 3.01"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", ""),
    ("psf", "python", "python software foundation licen[cs]e", "2.0"),
    ("qpl", "public", "q public licen[cs]e", "1.0"),
    ("sspl", "server", "server side public licen[cs]e", "1.0"),
    ("unlicense", "unlicense", "unlicense", ""),
    ("upl", "universal", "universal permissive licen[cs]e", "1.0"),
    ("vim", "vim", "vim licen[cs]e", ""),
    ("w3c", "w3c", "w3c(?: software)?(?: notice and)? licen[cs]e", ""),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", ""),
    ("zpl", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
)
#: Licences that are also named by their identifier alone, as in Apache-2.0.
IDENTIFIED = ("apache", "bsd")
#: Sentences that open the text of a licence, as (label, keyword, words).
OPENINGS = (
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
)
#: Short names that are also written in one word with their version, as in GPLv3.
JOINED = ("agpl", "gpl", "lgpl")
#: Words that grant a licence.
GRANT = "(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of the )?"
#: Confidence of a detection by priority, the most telling kind of rule first.
SCORES = {1: 1.0, 2: 0.95, 3: 0.9, 4: 0.8}
#: Every rule's text holds one of these: license, GPL, SPDX, CC0, Creative, CC BY, Apache, BSD, or a word or two of an opening.
KEYWORDS = r"[LlGgSsCcAaBbRrPpUu](?i:icen[cs]e|pl|pdx|c0|reative|c[^0-9a-z]+by|pache|sd[^0-9a-z]|edistribution|ermission|nencumbered)"

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules() -> list[tuple[int, int, str, str, str]]:
    """(number, priority, label, keyword, pattern), most telling first.

    Patterns run over lower-case words with one space between them, so "2.0" is "2 0".
    """
    found = []
    for label, keyword, name, versions in LICENSES:
        spelled = label.replace("-", " ")
        for version in versions.split():
            words = version.replace(".", " ").replace("-", " ")
            loose = words.removesuffix(" 0") + ("(?: 0)?" if words.endswith(" 0") else "")
            found.append((1, f"{label}-{version}", "spdx", f"spdx licen[cs]e identifier {spelled} {words}"))
            if label in IDENTIFIED:
                found.append((2, f"{label}-{version}", keyword, f"{spelled} {words}(?: licen[cs]ed?)?(?! [0-9])"))
            elif name.endswith(" licen[cs]e"):
                found.append((2, f"{label}-{version}", keyword, f"{name.removesuffix(' licen[cs]e')} {words} licen[cs]e"))
            if keyword == "commons":
                found.append((2, f"{label}-{version}", "creativecommons", f"creativecommons org licen[cs]es {spelled.removeprefix('cc ')} {words}"))
            if "clause" in version:
                found.append((2, f"{label}-{version}", keyword, f"(?:{GRANT})?(?:{words} {name}|{label} {words} licen[cs]e)"))
            else:
                found.append((2, f"{label}-{version}", keyword, f"(?:{GRANT})?{name}(?: version| v)? v?{loose}(?! [0-9])"))
            for joined in (f"{keyword}v", keyword) if keyword in JOINED else ():
                word = joined + words.split()[0]
                found.append((2, f"{label}-{version}", word, f"(?:{GRANT})?{name.removesuffix(keyword)}{joined}{loose}(?! [0-9])"))
                found.append((4, label, word, name.removesuffix(keyword) + word))
        found.append((1, label, "spdx", f"spdx licen[cs]e identifier {spelled}"))
        found.append((3, label, keyword, f"{GRANT}{name}"))
        found.append((4, label, keyword, f"{name}d?" if name.endswith(" licen[cs]e") else name))
    found += [(3, label, keyword, opening) for label, keyword, opening in OPENINGS]
    found = sorted(dict.fromkeys(found), key=lambda rule: rule[0])
    return [(number, priority, label, keyword, f"(?<= ){pattern}(?= )") for number, (priority, label, keyword, pattern) in enumerate(found)]


def word_count(text: Column) -> Column:
    """Number of words; splitting at the gaps is much faster than matching the words."""
    edge = lambda one: one.rlike(_NOT_WORD).cast("int")
    return F.when(text == "", 0).otherwise(F.size(F.split(text, _NOT_WORD)) - edge(F.left(text, F.lit(1))) - edge(F.right(text, F.lit(1)))).cast("long")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def normalized(text: Column) -> Column:
    """Words with A-Z in lower case and one space around each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _NOT_WORD, " ")), F.lit(" "))


def detections(marked: DataFrame) -> DataFrame:
    """(doc_id, text_hash, label, priority) of the detections that overlaps leave, over columns doc_id, text_hash and words."""
    table = rule_table(marked)
    keywords = F.array(*(F.lit(k) for k in sorted({rule[3] for rule in rules()})))
    keyed = marked.withColumn("held", F.explode(F.array_intersect(keywords, F.split("words", " "))))
    hit = keyed.join(table, F.col("held") == F.col("keyword")).filter(F.rlike("words", "pattern"))
    between, found = F.split("words", F.col("pattern")), F.regexp_extract_all("words", "pattern", F.lit(0))
    pieces = hit.select(
        "doc_id", "text_hash", "number", "priority", "label", F.posexplode(F.arrays_zip(between.alias("before"), found.alias("match"))).alias("place", "m")
    ).select("doc_id", "text_hash", "number", "priority", "label", "place", _spaces(F.col("m.before")).alias("before"), (_spaces(F.col("m.match")) + 1).alias("n"))
    # a match is followed by its words' inner spaces, so counting spaces counts words
    text = ["doc_id", "text_hash"]
    upto = Window.partitionBy(*text, "number").orderBy("place")
    spans = pieces.withColumn("start", F.sum(F.col("before") + F.col("n") - 1).over(upto) - F.col("n")).filter("n is not null")
    spans = spans.withColumn("end", F.col("start") + F.col("n"))
    earlier = Window.partitionBy(*text).orderBy("start", F.desc("end"), "priority", "number").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(*(F.when(F.col("priority") == p, F.max(F.when(F.col("priority") <= p, F.col("end"))).over(earlier)) for p in SCORES), F.lit(-1))
    return spans.withColumn("reach", reach).filter("reach < end").select(*text, "label", "priority", "start", "end")


def rule_table(marked: DataFrame) -> DataFrame:
    """The rules as a small table of fixed size, sent to every task."""
    return F.broadcast(marked.sparkSession.createDataFrame(rules(), "number int, priority int, label string, keyword string, pattern string"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions of every row of ``docs``.

    Returns doc_id, n_words and

    - ``n_base``, ``first_word``, ``last_word``: places of the base phrases, and the
      smallest and largest word at which one starts (null without any)
    - ``base_labels``, ``labels``: labels of the base phrases, and of all detections with
      them; distinct, sorted and joined with commas, empty without any
    - ``score``: confidence of the surest detection, 0 without any

    Null texts count as empty.  Repeated rows stay, each with the same result.
    """
    text = F.coalesce("text", F.lit(""))
    marked = docs.select(
        "doc_id",
        word_count(text).alias("n_words"),
        F.when(text.rlike(KEYWORDS), normalized(text)).alias("words"),
    ).withColumn("text_hash", F.xxhash64("words"))
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in BASE_PHRASES.items():
        parts = F.split("words", f"(?<= ){phrase}(?= )")
        n = F.when(F.contains("words", F.lit(f" {phrase} ")), F.size(parts) - 1)
        counts.append(F.coalesce(n, F.lit(0)))
        firsts.append(F.when(n > 0, _spaces(parts[0]) - 1))
        lasts.append(F.when(n > 0, F.col("n_words") - _spaces(F.element_at(parts, -1)) + 1 - len(phrase.split())))
        labels.append(F.when(n > 0, F.lit(label)))
    based = marked.select(
        "doc_id", "n_words", "text_hash",
        sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_sort(F.array_compact(F.array(*labels))).alias("base"),
    )
    keyed = marked.filter("words is not null").dropDuplicates(["doc_id", "text_hash"])
    found = (
        detections(keyed).groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"))
        .agg(F.collect_set("label").alias("found"), F.min("priority").alias("best"))
    )
    score = F.coalesce(*(F.when(F.col("best") == p, F.lit(s)) for p, s in SCORES.items()), F.when(F.size("base") > 0, F.lit(min(SCORES.values()))), F.lit(0.0))
    every = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return based.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"), score.alias("score")
    )
