"""Small document tables that the tests build; all texts here are made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "ra", "te", "zo") for b in ("", "n", "rk", "st", "mi", "lo", "pe", "du")]


def prose(seed: int, sentences: int) -> str:
    """Invented sentences, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choices(WORDS, k=rng.randint(5, 12))).capitalize() + "." for _ in range(sentences))


def documents(spark, texts, extra=False):
    """One document per text, ids from 1, over three sources and a null one."""
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b", "c"][i % 4], len(t or "")) for i, t in enumerate(texts, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    if extra:
        # names that operators use for columns of their own
        for name in ("size", "component", "block", "number", "words", "shard_of", "rest_of", "n"):
            docs = docs.withColumn(name, docs["doc_id"])
    return docs


ODD = [None, "", "   \n\t", "x", "one two", "é ß　ü", "same words here", "same words here", "a\x00b\x1cc", "word " * 3000, prose(1, 12), prose(1, 12), prose(2, 12)]
empty = pytest.mark.parametrize("texts", [[], ODD], ids=["empty", "odd"])
