"""Synthetic text and edge-case rows that every operator must handle."""

from __future__ import annotations

import random

import numpy as np

_SYLLABLES = "ba ke mi no pu ra se ti vo la den gor".split()


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n \x0b\x0c"),
    (4, "One"),
    (5, "Two WORDS"),
    (
        6,
        "É é\u00a0no-break \u2003 漢字 🙂🙂 it's  <|endoftext|> \x00 \x1c\x85 \ufdd0 12 345\n\nEnd.  ",
    ),
    (7, "a row that comes twice"),
    (7, "a row that comes twice"),
    (8, "one id with two texts"),
    (8, "and this is its other text"),
    (None, "a text without any id"),
    (None, None),
    (-(2**62), generate_text(70_000, seed=1)),
    (2**62, "x" * 20_000),
]


def ids_of(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (a != b)))
    return row[-1]
