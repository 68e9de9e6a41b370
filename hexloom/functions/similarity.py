"""Fuzzy similarity scoring for normalized names.

Names of similar length (the longer under 1.5 times the shorter) score the maximum of:

* Simple ratio: R, which is 200 times their longest common subsequence length over their combined length.
* Token sort ratio: 0.95 R with the words of each name sorted.
* Token set ratio: 0.95 R between any two of the shared words, and the shared words plus either name's other words.

Other pairs score 90 if the longer name contains the shorter and is at most eight times as long, and 0 otherwise.
"""

from __future__ import annotations

SIMILAR_LENGTH_RATIO = 1.5
MAX_LENGTH_RATIO = 8
REORDERED_SCORE = 95
CONTAINED_SCORE = 90.0


def similarity(a: str, b: str) -> float:
    """Return the similarity of two normalized names, from 0 to 100."""
    shorter, longer = sorted((a, b), key=len)
    if not shorter:
        return 0.0
    if len(longer) >= SIMILAR_LENGTH_RATIO * len(shorter):
        return (
            CONTAINED_SCORE
            if len(longer) <= MAX_LENGTH_RATIO * len(shorter) and shorter in longer
            else 0.0
        )
    words_a = sorted(a.split())
    words_b = sorted(b.split())
    shared = sorted(set(words_a) & set(words_b))
    combined_a, combined_b = (
        shared + sorted(set(words).difference(shared)) for words in (words_a, words_b)
    )
    reordered = (
        (words_a, words_b),
        (shared, combined_a),
        (shared, combined_b),
        (combined_a, combined_b),
    )
    variant_pairs = {(" ".join(x), " ".join(y)) for x, y in reordered if x} - {(a, b)}
    return max(
        [_ratio(a, b, 100), *(_ratio(x, y, REORDERED_SCORE) for x, y in variant_pairs)]
    )


def _ratio(a: str, b: str, max_score: int) -> float:
    """Return the scaled LCS ratio. Dividing integers once makes equal ratios equal floats; ties need no tolerance."""
    return 2 * max_score * common_subsequence_length(a, b) / (len(a) + len(b))


def common_subsequence_length(a: str, b: str) -> int:
    """Return the LCS length using the bit-parallel algorithm of Hyyrö (2004), with one bit per character."""
    char_masks: dict[str, int] = {}
    for index, character in enumerate(a):
        char_masks[character] = char_masks.get(character, 0) | 1 << index
    row = full_mask = (1 << len(a)) - 1
    for character in b:
        matched = row & char_masks.get(character, 0)
        row = ((row + matched) | (row - matched)) & full_mask
    return len(a) - row.bit_count()
