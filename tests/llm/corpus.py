"""Made-up documents for the tests: words drawn by a fixed seed, with copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, key string"


def words(seed: int, count: int, pool: int = 4000) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgéß") for _ in range(draw.randint(2, 7))) + str(draw.randrange(pool) % 7 or "") for _ in range(count)]


def documents() -> list[tuple]:
    texts: list[str | None] = [" ".join(words(k, 40 + 15 * k)) for k in range(12)]
    near = texts[5].split()
    near[7] = "changed"
    texts += [texts[3], texts[3].upper(), " ".join(near), " ".join(texts[8].split()[:60] + words(99, 30)), None, "", " \n\t", "one", "one two", "one two"]
    texts.append(" ".join(words(7, 9000)))
    return [(k, text, "en", "s", None, "x", None) for k, text in enumerate(texts)]


def table(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
