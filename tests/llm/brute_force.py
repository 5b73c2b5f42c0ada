"""Brute-force reference implementations for verifying the operators."""

import itertools
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

from tokenizers import Tokenizer

from tapeline.llm.token_ids import tokenizer_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def encode_with_reference_tokenizer(
    vocabulary_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def compute_text_stats(text: str | None) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def find_secrets_by_regex(text: str | None) -> list[tuple[str, int, int, int]]:
    assignment_pattern = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    )
    rules = [
        ("assign", assignment_pattern + "([A-Za-z0-9+/_.=-]+)", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    findings = [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(
    texts: dict[int, str | None], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> set[tuple[int, int, int, int]]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    candidates = {
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair for pair in candidates if pair[2] >= threshold * pair[3]}


def expected_jaccard_classes(
    texts: dict[int, str | None], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> set[tuple[int, int, int]]:
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b, _, _ in find_similar_pairs(texts, width, threshold):
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return {(i, len(shingles(texts[i], width)), min(clusters[i])) for i in texts}
