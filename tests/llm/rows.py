"""Small document tables for the corpus operators; all text is made up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def doc(doc_id, text, lang="en", source="s"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def table(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Invented words, reproducible from ``rng``."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
