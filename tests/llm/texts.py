"""Synthetic text data for tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "  two  spaces   and more    \n\n next.\r\nLine, with\ttab\x0bvertical\x0cfeed ",
    "It's 2024's 3.14, isn't it?! We'll,see..., I'M HERE",
    "no   break   em　 wide\u0085  next  line\x1c separator   x",
    "É é ́ ΟΔΟΣ. İstanbul ſ K ß 漢字かな 한글",
    "\U0001f600\U0001f469‍\U0001f467 \U0001fae9 \U00010d4a x",
    "mark▁ ▁▁ inside ▁",
    "nul\x00byte � ﻿",
    "before<|endoftext|> after <|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41>",
    " " * 70 + "x" + " " * 31,
    "a" * 3000,
    "=-" * 700,
]
COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate reproducible sentences from common English words and random pseudowords."""
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(COMMON_WORDS) + 1)]
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        if rng.random() < 0.35:
            [word] = rng.choices(COMMON_WORDS, weights)
        else:
            word = "".join(rng.choices("etaoinshrdlucmfw", k=rng.randint(3, 9)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [24, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).rstrip()


def edge_case_rows(long_words: int = 40_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case and long texts, a duplicate row, and duplicate and null IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, long_words),
        *(generate_prose(n, 20 * n) for n in range(1, 25)),
    ]
    rows = list(enumerate(texts, -3))
    return [
        *rows,
        rows[-1],
        (rows[-2][0], "same id, other text"),
        (None, "no id at all"),
    ]
