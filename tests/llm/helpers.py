"""Small tables of made-up documents for the tests of this folder."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, start=1):
    """A documents table; ``texts`` are texts or (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, start)]
    return spark.createDataFrame([(i, t, None, f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(rows)], DOCS)


def prose(seed, words=60, vocabulary=4000):
    """Random words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary):x}q" for _ in range(words))
