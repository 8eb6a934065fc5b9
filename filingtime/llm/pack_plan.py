"""Plan sequence packing from a length histogram: which lengths to combine, and how many times.

Implements the non-negative least squares (NNLS) method of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). Cost scales with the number of lengths, not the number of documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Combination = tuple[int, ...]


def plan_packs(histogram: np.ndarray, max_depth: int) -> Counter[Combination]:
    """Return repeat counts for combinations that together use each length exactly ``histogram[length]`` times.

    Pack capacity is the histogram's last index. The NNLS solution over all exact packs of up to ``max_depth``
    lengths is rounded and capped at the available counts. The remainder is packed greedily.
    """
    capacity = len(histogram) - 1
    remaining = Counter(
        {length: int(count) for length, count in enumerate(histogram) if count}
    )
    packs = [
        pack
        for pack in enumerate_exact_packs(capacity, max_depth, capacity)
        if all(length in remaining for length in pack)
    ]
    plan: Counter[Combination] = Counter()
    if packs:
        repeats = solve_repeat_counts(
            np.array([pack + (0,) * (max_depth - len(pack)) for pack in packs]),
            histogram,
        )
        for index in np.argsort(-repeats, kind="stable")[
            : np.count_nonzero(repeats > 0.5)
        ]:
            length_counts = Counter(packs[index])
            count = min(
                round(repeats[index]),
                *(
                    remaining[length] // per_pack
                    for length, per_pack in length_counts.items()
                ),
            )
            remaining.subtract(
                {length: count * per_pack for length, per_pack in length_counts.items()}
            )
            plan[packs[index]] = count
    return plan + pack_best_fit(+remaining, capacity)


def enumerate_exact_packs(
    capacity: int, max_depth: int, max_length: int
) -> Iterator[Combination]:
    """Yield all non-increasing tuples of at most ``max_depth`` lengths up to ``max_length`` that sum to ``capacity``."""
    for first in range(min(capacity, max_length), (capacity - 1) // max_depth, -1):
        if first == capacity:
            yield (first,)
        else:
            yield from (
                (first, *rest)
                for rest in enumerate_exact_packs(
                    capacity - first, max_depth - 1, first
                )
            )


def solve_repeat_counts(packs: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat counts of ``packs`` that best match the histogram, using NNLS.

    Each row of ``packs`` is a zero-padded list of lengths. Uses the Lawson-Hanson active-set method,
    which yields no more positive counts than there are lengths, so the rounding error is small.
    """
    num_bins = len(histogram)
    target = np.append(0.0, histogram[1:] / histogram[1:].max())
    active = np.empty(0, int)
    solution = np.empty(0)
    columns = np.empty((0, num_bins))
    for _ in range(10 * num_bins):
        neg_gradient = (target - solution @ columns)[packs].sum(axis=1)
        neg_gradient[active] = 0
        if neg_gradient[best := neg_gradient.argmax()] < 1e-9:
            break
        column = np.append(0, np.bincount(packs[best], minlength=num_bins)[1:])
        active = np.append(active, best)
        solution = np.append(solution, 0)
        columns = np.vstack([columns, column])
        while True:
            unconstrained = np.linalg.solve(
                columns.T[packs[active]].sum(axis=1), columns @ target
            )
            if not len(infeasible := np.flatnonzero(unconstrained < 0)):
                break
            step_sizes = solution[infeasible] / (
                solution[infeasible] - unconstrained[infeasible]
            )
            solution += step_sizes.min() * (unconstrained - solution)
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            solution = solution[keep_mask]
            columns = columns[keep_mask]
        solution = unconstrained
    repeats = np.zeros(len(packs))
    repeats[active] = solution * histogram[1:].max()
    return repeats


def pack_best_fit(length_counts: Counter[int], capacity: int) -> Counter[Combination]:
    """Pack lengths with best-fit decreasing, processing identical packs in bulk."""
    packs_by_space: dict[int, list[tuple[Combination, int]]] = defaultdict(list)
    packs_by_space[capacity].append(((), length_counts.total()))
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if packs_by_space[space]
            )
            pack, count = packs_by_space[free_space].pop()
            per_pack = min(free_space // length, remaining)
            num_packs = min(count, remaining // per_pack)
            packs_by_space[free_space - per_pack * length].append(
                (pack + (length,) * per_pack, num_packs)
            )
            if num_packs < count:
                packs_by_space[free_space].append((pack, count - num_packs))
            remaining -= per_pack * num_packs
    plan: Counter[Combination] = Counter()
    for free_space in range(capacity):
        for pack, count in packs_by_space[free_space]:
            plan[pack] += count
    return plan
