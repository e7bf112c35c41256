"""Made-up documents for the tests: copies, near copies, shared passages and odd rows."""

import random

WORDS = "the of river stone écrit light under maß garden seven often paper cloud iron wheat ñandú".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(seed: int = 0, n: int = 40) -> list[tuple]:
    """(doc_id, text, kept): the last column clashes with names that operators add."""
    rng = random.Random(seed)
    passage = "\n".join(sentence(rng, 12) for _ in range(4))
    rows = []
    for i in range(n):
        lines = [sentence(rng, rng.randrange(3, 20)) for _ in range(rng.randrange(1, 8))]
        if i % 5 == 0:
            lines.insert(rng.randrange(len(lines) + 1), passage)
        rows.append((i, "\n".join(lines), "old"))
    near = rows[3][1].split(" ")
    texts = [rows[1][1], rows[1][1], " ".join([*near[:-1], "changed"]), None, "", "   \n\t ", "a", "a a a a a a a a a a a a", "x\n" * 30, "zu " * 4000, "\x00\x1f é  \U0001f600" * 9, passage + "\n" + passage]
    rows += [(n + i, text, "old") for i, text in enumerate(texts)]
    return [*rows, rows[2], (None, "no id but some words of its own here", None)]


SCHEMA = "doc_id long, text string, kept string"
