"""The cube method of balanced sampling (Deville and Tillé, 2004), for one bounded block of units.

Each unit has a size and an inclusion probability (``chances``). The flight phase moves the probabilities to 0 or 1 by
a random walk in the null space of the two balancing constraints. This preserves their sum, their size-weighted sum
and, in expectation, each unit's probability. The landing phase rounds the few that remain fractional.
"""

import numpy as np

MAX_LANDING_UNITS = 12
_PROBABILITY_TOLERANCE = 1e-9


def is_undecided(chances: np.ndarray) -> np.ndarray:
    return (chances > 0) & (chances < 1)


def fly(
    sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase. Return probabilities with the same two totals, at most MAX_LANDING_UNITS of them fractional.

    Each step moves the largest undecided unit and compensates across all others, leaving small units for landing.
    """
    chances = chances.copy()
    undecided = np.argsort(-sizes, kind="stable")
    while (
        len(undecided := undecided[is_undecided(chances[undecided])])
        > MAX_LANDING_UNITS
    ):
        probs = chances[undecided]
        direction = _find_balanced_direction(sizes[undecided])
        magnitude = np.maximum(np.abs(direction), 1e-300)
        forward_slack = np.where(direction > 0, 1 - probs, probs)
        step_forward = (forward_slack / magnitude).min()
        step_back = ((1 - forward_slack) / magnitude).min()
        probs += direction * (
            step_forward
            if random.random() * (step_forward + step_back) < step_back
            else -step_back
        )
        chances[undecided] = np.where(
            np.abs(probs - probs.round()) < _PROBABILITY_TOLERANCE,
            np.abs(probs.round()),
            probs,
        )
    return chances


def run_landing_phase(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Enumerate all roundings of the fractional probabilities and return the one with the lowest balancing error.

    Size error dominates: one unit too many or too few costs as much as a tenth of the mean unit size. Ties go to the
    rounding closest to the input probabilities.
    """
    undecided = np.flatnonzero(is_undecided(chances))
    if not len(undecided):
        return chances
    roundings = np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - chances[undecided]
    size_error = np.abs(deltas @ sizes[undecided]) / max(sizes[undecided].mean(), 1)
    cost = (
        size_error
        + 0.1 * np.abs(deltas.sum(axis=1))
        + 1e-6 * np.abs(deltas).sum(axis=1)
    )
    sample = chances.copy()
    sample[undecided] = roundings[cost.argmin()]
    return sample


def settle(
    sizes: np.ndarray,
    chances: np.ndarray,
    random: np.random.Generator,
    most_flights: int = 8,
) -> np.ndarray:
    """Run both phases and return the best sample, retrying if rounding a large unit leaves too much size error."""
    samples_by_error = {}
    for _ in range(most_flights):
        sample = run_landing_phase(sizes, fly(sizes, chances, random))
        samples_by_error[abs((sample - chances) @ sizes)] = sample
        if min(samples_by_error) <= sizes.mean() / 20:
            break
    return samples_by_error[min(samples_by_error)]


def _find_balanced_direction(sizes: np.ndarray) -> np.ndarray:
    """Project the first unit's basis vector onto the constraints' null space, or the second's if that would be zero.

    The projection is zero when only the first unit differs in size, as the others then cannot compensate for it.
    """
    centred = sizes - sizes.mean()
    pivot = 1 if sizes[0] != sizes[1] == sizes[-1] else 0
    direction = -1 / len(sizes) - centred * centred[pivot] / (centred @ centred or 1)
    direction[pivot] += 1
    return direction
