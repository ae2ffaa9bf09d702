"""Re-Pair compression (Larsson and Moffat, 2000) of one shard of token ids, replacing many pairs per pass."""

from dataclasses import dataclass

import numpy as np

from storefolio.llm.batches import concat_ranges

# Storing a rule takes three integers, so it only saves space when used at least four times.
MIN_PAIR_FREQUENCY = 4
# Stop once a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` and its production rules. Symbols at or above ``first_rule`` are nonterminals.

    Nonterminal ``first_rule + n`` expands to ``lefts[n]`` followed by ``rights[n]``, ``lengths[n]`` token ids in total.
    """

    first_rule: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids at positions ``[start, stop)``, expanding only the symbols that overlap that range."""
        lengths = np.concatenate((np.ones(self.first_rule, np.int32), self.lengths))
        symbols = self.sequence
        sizes = lengths[self.sequence]
        offsets = np.cumsum(sizes, dtype=np.int32) - sizes - start
        token_ids = np.empty(stop - start, "<u4")
        is_partial = len(token_ids) < sizes.sum()
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(token_ids)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            terminals = np.flatnonzero(symbols < self.first_rule)
            token_ids[offsets[terminals]] = symbols[terminals]
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols[nonterminals] - self.first_rule
            offsets = offsets[nonterminals]
            lefts = self.lefts.take(rules)
            symbols = np.concatenate((lefts, self.rights.take(rules)))
            offsets = np.concatenate((offsets, offsets + lengths.take(lefts)))
        return token_ids


def re_pair(token_ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing frequent pairs of adjacent symbols with nonterminals.

    When two pairs overlap, the more frequent one is replaced, as it would be if pairs were processed one at a time.
    """
    sequence = token_ids.astype(np.int32)
    first_rule = int(sequence.max(initial=0)) + 1
    rules = np.empty((0, 2), np.int32)
    lengths = np.ones(first_rule, np.int32)
    while len(sequence) > 1:
        pairs, ranks = _frequent_pairs(sequence, len(lengths))
        positions = _select_non_overlapping_pairs(ranks)
        is_rule = (
            np.bincount(ranks[positions], minlength=len(pairs) + 1)
            >= MIN_PAIR_FREQUENCY
        )
        positions = positions[is_rule[ranks[positions]]]
        sequence[positions] = (len(lengths) + np.cumsum(is_rule) - 1)[ranks[positions]]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence[np.flatnonzero(keep_mask)]
        new_rules = pairs[is_rule[1:]]
        rules = np.concatenate((rules, new_rules))
        lengths = np.concatenate(
            (lengths, lengths[new_rules].sum(axis=1, dtype=np.int32))
        )
        if len(positions) < MIN_GAIN * len(sequence):
            break
    return Grammar(first_rule, rules[:, 0], rules[:, 1], lengths[first_rule:], sequence)


def _frequent_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent pairs by ascending count, and each position's 1-based pair rank (0 if infrequent)."""
    keys, positions = _sort_with_indices(
        sequence[:-1] * np.int64(n_symbols) + sequence[1:], n_symbols**2
    )
    lookahead = MIN_PAIR_FREQUENCY - 1
    run_continues = np.pad(keys[:-lookahead] == keys[lookahead:], 1)
    starts, stops = (
        np.flatnonzero(run_continues[:-1] != run_continues[1:]).reshape(-1, 2).T
    )
    order = np.argsort(stops - starts, kind="stable")
    starts, counts = starts[order], (stops - starts)[order] + lookahead
    ranks = np.zeros(len(keys), np.int32)
    ranks[positions[concat_ranges(starts, counts)]] = np.repeat(
        np.arange(1, len(starts) + 1, dtype=np.int32), counts
    )
    return np.column_stack(np.divmod(keys[starts], n_symbols)).astype(np.int32), ranks


def _sort_with_indices(
    keys: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When a key and its index fit in one int64, sort the packed values, which is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if upper_bound.bit_length() + index_bits > 63:
        indices = np.argsort(keys)
        return keys[indices], indices
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _select_non_overlapping_pairs(ranks: np.ndarray) -> np.ndarray:
    """Return positions of non-overlapping pairs, repeatedly selecting local rank maxima among the remaining pairs."""
    priority = np.pad(2 * ranks, 1)
    # Identical pairs overlap only in a run of one symbol, so break ties by favouring alternate positions.
    priority[1::2] += priority[1::2] > 0
    current = priority[1:-1]
    before = priority[:-2]
    after = priority[2:]
    selected = np.zeros(len(ranks), bool)
    for _ in range(3):
        is_dominated = (current <= before) | (current <= after)
        selected |= ~is_dominated
        for view in (before, current, after):
            view *= is_dominated
    return np.flatnonzero(selected)
