"""Blocking keys for fuzzy joins, built from Spark expressions only. Any two similar names share at least one key.

Keys are derived from a name's rarest parts, so frequent words such as "San" don't generate candidate pairs.
There is one key type for each way in which ``similarity`` can give a pair a high score.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from hexloom.functions.similarity import (
    SIMILAR_LENGTH_RATIO,
    MAX_LENGTH_RATIO,
    REORDERED_SCORE,
)
from hexloom.functions.sql import constant, literal

_WINDOW = 8
_QUICK_KEY_LETTERS = 6
_QUICK_EXTRA_LETTERS = 2


def key_budget_for(dictionary_size: int) -> int:
    """Return the maximum number of keys per name. Longer keys collide far less often, which pays off in large joins."""
    return min(max(round(3 * math.sqrt(dictionary_size)), 64), 20_000)


@dataclass(frozen=True)
class MatchKeys:
    """Blocking key generator. The frequency counts and ``budget`` (roughly the keys per name) don't affect recall.

    ``approximate`` trades that guarantee for a small, fixed number of keys: a name may have two letters that its match
    lacks, reordered words must include an unchanged rare word, and a substring match must start at the start of a word.
    """

    letter_counts: Mapping[str, int]
    word_counts: Mapping[str, int]
    threshold: float
    budget: int = 64
    approximate: bool = False

    def of(self, names: DataFrame, is_dictionary: bool) -> DataFrame:
        """Explode normalized (``folded``) names to one row per ``key``, with each variant's ``length`` and ``letters``.

        ``letters`` is a bitmask with one bit per letter. Both are zero for word and substring keys, disabling pruning.
        """
        probe_tag = str(is_dictionary)
        index_tag = str(not is_dictionary)
        partial_keys = f"""concat(
            transform(array_append({self._rare_words()}, '~' || {self._rare_window()}), k -> xxhash64({probe_tag}, k)),
            transform(array_union(_words, {self._windows()}), k -> xxhash64({index_tag}, k))
        )"""
        ordered_keys = self._skeletons("_spelling", self.threshold / 100, "=")
        unordered_keys = self._skeletons(
            "_sorted", self.threshold / REORDERED_SCORE, "*"
        )
        variants = "array(folded, array_join(_words, ' '), array_join(array_distinct(_words), ' '), NULL)"
        if self.approximate:
            unordered_keys = "array()"
            variants = "array(folded, NULL)"
        letter_bit = "shiftleft(1L, (ascii(letter) + 26 * (n + 1 - instr(_sorted, letter))) % 63)"
        bitmask = f"aggregate(transform(split(_sorted, ''), (letter, n) -> {letter_bit}), 0L, (bits, bit) -> bits | bit)"
        keys = f"IF(_spelling IS NULL, {partial_keys}, concat({unordered_keys}, IF(_spelling = folded, {ordered_keys}, array())))"
        variants_df = (
            names.selectExpr(
                "*", "explode(array(array_remove(split(folded, ' '), ''))) AS _words"
            )
            .selectExpr("*", f"explode(array_distinct({variants})) AS _spelling")
            .selectExpr(
                "*",
                "explode(array(array_join(sort_array(split(_spelling, '')), ''))) AS _sorted",
            )
        )
        # Wrap each step in a generator so that it is evaluated once rather than once per key.
        fields = f"coalesce(length(_spelling), 0) AS length, coalesce({bitmask}, 0) AS letters, {keys} AS _keys"
        keyed_df = variants_df.selectExpr(
            *names.columns, f"inline(array(struct({fields})))"
        )
        return keyed_df.selectExpr("* EXCEPT (_keys)", "explode(_keys) AS key")

    def _skeletons(self, text: str, ratio: float, tag: str) -> str:
        """Return SQL for subsequence keys: the k rarest letters, in order, of a long subsequence similar strings share.

        If a string has at most n letters outside that subsequence, those k are among its own n + k rarest. The key
        length k depends only on the length of the subsequence, so both strings of a pair use the same k.
        """
        if ratio > 1:
            return "array()"
        min_lcs_length = (
            f"int(ceil(length({text}) * {literal(ratio / (2 - ratio))} - 1e-9D))"
        )
        num_extra = (
            f"length({text}) - {min_lcs_length} + 1 - int(array_position(sizes, k))"
        )
        if self.approximate:
            max_key_length = str(_QUICK_KEY_LETTERS)
            num_extra = f"least({num_extra}, {_QUICK_EXTRA_LETTERS})"
        else:
            max_extra = f"int(common * {literal(2 / ratio - 2)} + 1e-9D)"
            max_key_length = f"coalesce(get({constant(self._longest_keys(), 'ARRAY<INT>')}, {max_extra}), 1)"
        by_frequency = literal(
            "".join(sorted(sorted(self.letter_counts), key=self.letter_counts.get))
        )
        ranked = f"transform(split({text}, ''), (letter, n) -> struct(instr({by_frequency}, letter), letter, n + 1 AS at))"
        combinations = f"""aggregate(
            sequence(0, k - 1),
            array(struct(xxhash64('{tag}') AS key, 0 AS skipped)),
            (starts, step) -> flatten(transform(starts, start -> transform(
                sequence(start.skipped, size(pool) - k),
                skip -> struct(xxhash64(start.key, pool[step + skip]) AS key, skip AS skipped)
            )))
        ).key"""
        candidates = f"transform(sort_array(slice(rarest, 1, k + {num_extra})), at -> substr({text}, at, 1))"
        return _let(
            f"array_distinct(flatten(transform(array_distinct(sizes), k -> {_let(combinations, pool=candidates)})))",
            sizes=f"transform(sequence({min_lcs_length}, length({text})), common -> least(common, {max_key_length}))",
            rarest=f"sort_array({ranked}).at",
        )

    def _longest_keys(self) -> list[int]:
        """Return the maximum key length within budget, indexed by extra letter count. Beyond the list it is 1."""
        sizes = [2**30]
        while sizes[-1] > 1:
            sizes.append(
                next(
                    size
                    for size in count(1)
                    if math.comb(size + 1 + len(sizes), size + 1) > self.budget
                )
            )
        return sizes

    def _rare_words(self) -> str:
        """Return SQL for a prefix filter: enough rare words that any name sharing nearly all words contains one."""
        sort_key = f"struct({self._count_of('word')}, -length(word), word AS word)"
        ranked_words = (
            f"sort_array(transform(array_distinct(_words), word -> {sort_key})).word"
        )
        unmatched_ratio = literal(
            1 - self.threshold / (2 * REORDERED_SCORE - self.threshold)
        )
        max_unmatched = f"length(array_join(rarest, ' ')) * {unmatched_ratio} + 1e-9D"
        in_prefix = f"n = 0 OR length(array_join(slice(rarest, 1, n), ' ')) + 1 <= {max_unmatched}"
        return _let(f"filter(rarest, (word, n) -> {in_prefix})", rarest=ranked_words)

    def _rare_window(self) -> str:
        """Return SQL for the n-gram that least overlaps frequent words. Any name containing this one also has it."""
        letter_weights = f"array_repeat({self._count_of('word')}, length(word) + 1)"
        counts = f"flatten(transform(split(folded, ' '), word -> {letter_weights}))"
        overlap = (
            f"aggregate(slice(commonness, at, {_WINDOW}), 0L, (total, n) -> total + n)"
        )
        best_start = f"array_min(transform({self._starts(str(_WINDOW))}, at -> struct({overlap}, at AS at))).at"
        return f"substr(folded, {_let(best_start, commonness=counts)}, {_WINDOW})"

    def _windows(self) -> str:
        """Return SQL for every n-gram that a shorter name contained in this one could use as its key."""
        is_valid_width = f"""width >= least(length(folded) / {MAX_LENGTH_RATIO}, {_WINDOW})
                   AND width * {SIMILAR_LENGTH_RATIO} <= length(folded)"""
        ngrams = f"transform({self._starts('width')}, at -> '~' || substr(folded, at, width))"
        return f"flatten(transform(filter(sequence(1, {_WINDOW}), width -> {is_valid_width}), width -> {ngrams}))"

    def _starts(self, width: str) -> str:
        all_starts = f"sequence(1, greatest(length(folded) - {width} + 1, 1))"
        word_starts = (
            f"filter({all_starts}, at -> at = 1 OR substr(folded, at - 1, 1) = ' ')"
        )
        return word_starts if self.approximate else all_starts

    def _count_of(self, word: str) -> str:
        return f"coalesce({constant(dict(self.word_counts), 'MAP<STRING, BIGINT>')}[{word}], 0)"


def _let(body: str, **bindings: str) -> str:
    """Return SQL for ``body`` with each name bound to its value, which is evaluated only once."""
    for name, value in bindings.items():
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
