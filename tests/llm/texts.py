"""Made-up documents with copies, shared lines and passages, odd characters and NULLs."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, stats string, row string, kept string, spans string"


def rows(seed: int = 1, count: int = 300) -> list[tuple]:
    rnd = random.Random(seed)
    syllables = ["ba", "ré", "to", "mi", "Ka", "lun", "ß", "ox", "der", "漢"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4))) + rnd.choice(["", "", "", ",", ".", "!!", "'s"])
    words = [word() for _ in range(400)]
    line = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared = [line(rnd.randint(6, 90)) for _ in range(12)]
    texts: list[str | None] = []
    for _ in range(count):
        if texts and rnd.random() < 0.2:
            text = rnd.choice(texts) or ""
            texts.append(text if rnd.random() < 0.5 else text.replace(" ", "  ", 1) + " " + word())
        else:
            texts.append("\n".join(rnd.choice([line(rnd.randint(0, 60)), rnd.choice(shared), "  " + rnd.choice(shared).upper() + "\t"]) for _ in range(rnd.randint(1, 6))))
    texts += [None, "", " ", "\n", "\n\n x", "a  b   c \n \n d", "\x1c x\x0b y\xa0z", line(6000), "same " * 900, "a" * 3000, "x <|endoftext|> y", "don't  stop", "é" * 39, "é" * 40]
    return [(i, t, rnd.choice(["en", "de", None]), rnd.choice(["a", "a", "a", "b", None]), None if t is None else len(t), "x", None, "y", "z") for i, t in enumerate(texts)]


def frame(spark, data: list[tuple] | None = None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
