"""Sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

A packing plan lists which combinations of lengths share a sequence, and how often. Its size and
computation cost depend on the sequence capacity, not on the number of documents.
"""

from collections import Counter, defaultdict

import numpy as np

PackingPlan = list[tuple[Counter, int]]

# Stop fitting once no pattern improves the fit by more than the error introduced by rounding.
_MIN_GAIN = 0.5
_MIN_RELATIVE_GAIN = 1e-4
_STEPS_PER_LENGTH = 4


def build_packing_plan(histogram: np.ndarray) -> PackingPlan:
    """Return patterns and repeat counts that pack exactly ``histogram[n]`` items of each length n.

    The capacity is the histogram's last index. A pattern counts the items of each length in one
    sequence. Repeat counts are fitted and rounded for patterns that fill a sequence with up to
    three items. The remainder is packed with best-fit decreasing, with no limit on the item count.
    """
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    remaining, plan = histogram.copy(), []
    # Skip repeat counts below 1: rounding them up would consume short items other patterns need.
    n_selected = np.count_nonzero(repeats.round(6) >= 1)
    for pattern_idx in np.argsort(-repeats, kind="stable")[:n_selected]:
        pattern = Counter(filter(None, patterns[pattern_idx].tolist()))
        available = min(remaining[length] // n for length, n in pattern.items())
        if count := int(min(round(repeats[pattern_idx]), available)):
            plan.append((pattern, count))
            for length, n in pattern.items():
                remaining[length] -= n * count
    return plan + _best_fit_decreasing(remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all ascending triples of observed lengths summing to the capacity; 0 means no item."""
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    lengths = np.flatnonzero(is_present)
    short, middle = (lengths[indices] for indices in np.triu_indices(len(lengths)))
    triples = np.column_stack([short, middle, capacity - short - middle])
    triples = triples[triples[:, 2] >= middle]
    return triples[is_present[triples[:, 2]]]


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the non-negative pattern repeat counts that best approximate the histogram.

    Uses the Lawson-Hanson active-set method. It selects at most one pattern per length, which
    keeps the rounding error small.
    """
    # Exclude full-length items: they have their own pattern and would dominate the target's scale.
    capacity = len(histogram) - 1
    target = np.concatenate([[0], histogram[1:capacity], [0]]).astype(float)
    min_gain = max(_MIN_GAIN, _MIN_RELATIVE_GAIN * target.mean())
    short, middle, long = np.ascontiguousarray(patterns.T)
    active = _ActiveSet(patterns, target)
    for _ in range(_STEPS_PER_LENGTH * capacity if len(patterns) else 0):
        residual = active.residual()
        gains = residual[short] + residual[middle] + residual[long]
        best = gains.argmax()
        if gains[best] < min_gain or not active.add(best, gains[best]):
            break
    repeats = np.where(long == capacity, float(histogram[capacity]), 0)
    repeats[active.members[active.used]] = active.repeats[active.used]
    return repeats


class _ActiveSet:
    """The patterns with positive repeat counts, one per slot, and their least-squares solution.

    ``factor @ factor.T`` is the inverse of their Gram matrix. Adding a pattern fills one column of
    ``factor``. Removing one applies a Householder reflection that maps its row onto a single
    column, which is then zeroed.
    """

    def __init__(self, patterns: np.ndarray, target: np.ndarray) -> None:
        self.patterns, self.target = patterns, target
        n_slots = np.count_nonzero(target) + 1
        self.members = np.zeros(n_slots, int)
        self.used = np.zeros(n_slots, bool)
        self.repeats = np.zeros(n_slots)
        self.factor = np.zeros((n_slots, n_slots))

    def residual(self) -> np.ndarray:
        lengths = self.patterns[self.members].ravel()
        residual = self.target - np.bincount(
            lengths, self.repeats.repeat(3), len(self.target)
        )
        residual[0] = 0
        return residual

    def add(self, pattern_idx: int, gain: float) -> bool:
        """Add a pattern and re-solve. Return False if it is linearly dependent on the others."""
        column = np.bincount(self.patterns[pattern_idx], minlength=len(self.target))
        column[0] = 0
        dot_products = column[self.patterns[self.members]].sum(axis=1) * self.used
        nonzero_slots = np.flatnonzero(dot_products)
        projected = dot_products[nonzero_slots] @ self.factor[nonzero_slots]
        if (schur_complement := column @ column - projected @ projected) < 1e-9:
            return False
        slot = self.used.argmin()
        direction = -(self.factor @ projected)
        direction[slot] = 1
        self.members[slot], self.used[slot] = pattern_idx, True
        self.factor[:, slot] = direction / np.sqrt(schur_complement)

        solution = self.repeats + direction * gain / schur_complement
        while len(negative := np.flatnonzero(solution < -1e-9)):
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - solution[negative]
            )
            self.repeats += step_sizes.min() * (solution - self.repeats)
            self._remove(negative[step_sizes.argmin()], solution)
        self.repeats = np.maximum(solution, 0)
        return True

    def _remove(self, slot: int, solution: np.ndarray) -> None:
        householder = self.factor[slot].copy()
        update = self.factor @ householder
        solution -= update * (solution[slot] / update[slot])
        signed_norm = np.copysign(np.sqrt(update[slot]), householder[slot])
        householder[slot] += signed_norm
        update += signed_norm * self.factor[:, slot]
        self.factor -= np.outer(update, householder * (2 / (householder @ householder)))
        self.factor[slot] = self.factor[:, slot] = 0
        self.used[slot], self.repeats[slot], solution[slot] = False, 0, 0


def _best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack items with best-fit decreasing, processing identical sequences as a group."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, PackingPlan] = defaultdict(list)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if by_free_space.get(space)
                ),
                capacity,
            )
            pattern, n_open = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else (Counter(), n_remaining)
            )
            n_per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_open, n_remaining // n_per_sequence)
            by_free_space[free_space - n_per_sequence * length].append(
                (pattern + Counter({length: n_per_sequence}), n_filled)
            )
            if pattern and n_open > n_filled:
                by_free_space[free_space].append((pattern, n_open - n_filled))
            n_remaining -= n_per_sequence * n_filled
    return [entry for entries in by_free_space.values() for entry in entries]
