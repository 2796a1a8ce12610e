"""Texts that the tests of the text operators share, all made up by a seeded generator."""

import random
from collections import Counter

SYLLABLES = "an en on the er re ti st ing ou ha wh ed or".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one sign, one word, repeated, non-ASCII and very long texts."""
    long = prose(1, 30_000)
    return [None, "", " \n\t", "!", "the", prose(2, 300), prose(2, 300), "É à ß 漢字 😀 " * 40, "a " * 900, long]


def rows(frame, *names):
    return Counter(tuple(row) for row in frame.select(*names).collect())
