"""Knapsack selection of how many documents of each length to use to fill a length budget."""

import numpy as np

# Budget reserved for dynamic programming, in addition to twice the maximum document length.
_RESERVE = 2**15
_TOLERANCE = 0.005


def fit_target(
    lengths: np.ndarray,
    counts: np.ndarray,
    target: int,
    max_repeats: int,
    seed: int = 0,
) -> np.ndarray:
    """Return the number of copies to select per length so that the total is close to ``target``.

    All documents are repeated for as many full epochs as fit, and some once more. If a few very
    long documents push the error above 0.5%, uneven repeats are used instead, provided that they
    reduce the error.
    """
    epochs, remainder = divmod(target, max(int(lengths @ counts), 1))
    balanced = epochs * counts + fit_budget(lengths, counts, remainder, seed)
    if abs(balanced @ lengths - target) <= _TOLERANCE * target:
        return balanced
    unbalanced = fit_budget(lengths, max_repeats * counts, target, seed)
    return min(balanced, unbalanced, key=lambda copies: abs(copies @ lengths - target))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents to select per length, up to ``counts``, to best match ``budget``.

    Most of a large budget is allocated proportionally, which preserves the length distribution.
    A bounded knapsack then fills the remainder, using a table whose size does not depend on the
    budget. Ties go to the smaller sum. Documents of length 0 are never selected.
    """
    reserve = _RESERVE + 2 * int(lengths.max(initial=0))
    selected = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
    return selected + _solve_subset_sum(
        lengths, counts - selected, budget - int(selected @ lengths), seed
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Round each length's share down, carrying the remainder over to the next shorter length."""
    selected = np.zeros_like(counts)
    total = int(lengths @ counts)
    carry = 0
    for i in np.argsort(-lengths):
        length, count = int(lengths[i]), int(counts[i])
        if length * count:
            carry += budget * length * count
            selected[i] = min(count, carry // (length * total))
            carry -= int(selected[i]) * length * total
    return selected


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    # An empty selection is off by the budget, so no sum above twice the budget can be optimal.
    table_size = 2 * budget + 1
    items = [
        (i, n_docs)
        for i in np.flatnonzero(lengths)
        for n_docs in _split_into_powers_of_two(
            min(counts[i], (table_size - 1) // lengths[i])
        )
    ]
    reachable = np.zeros(table_size, bool)
    reachable[0] = True
    last_item = np.zeros(table_size, np.int32)
    for item_idx in np.random.default_rng(seed).permutation(len(items)):
        if reachable[budget]:
            break
        i, n_docs = items[item_idx]
        weight = n_docs * lengths[i]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], last_item[new_sums] = True, item_idx
    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        i, n_docs = items[last_item[remaining]]
        selected[i] += n_docs
        remaining -= n_docs * lengths[i]
    return selected


def _split_into_powers_of_two(count: int) -> list[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to ``count``."""
    parts = []
    while count:
        parts.append(min(2 ** len(parts), count))
        count -= parts[-1]
    return parts
