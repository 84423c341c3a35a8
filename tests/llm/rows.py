"""Small document tables made up for the tests, with odd rows among them."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long, label string, hash long, rows string"

LONG = " ".join(f"w{n % 997}x{n % 13}" for n in range(60_000))

TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (2, "The quick brown fox jumps over the lazy dog near the old river bank today"),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, LONG),
    (7, "One word"),
    (8, "Été à la plage\nShared footer line\nÉté"),
    (9, "Shared footer line\n\nlicensed under the Apache License, version 2"),
    (9, "another text under an id that is taken"),
    (None, "a row without an id"),
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today"),
]


def documents(spark, texts=TEXTS):
    """``texts`` as a documents table; the last columns have names that operators may use inside."""
    rows = [
        (doc_id, text, None if n % 4 == 3 else "en", None if n % 5 == 4 else f"site{n % 3}", len(text or ""), n, "x", n, "y")
        for n, (doc_id, text) in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)
