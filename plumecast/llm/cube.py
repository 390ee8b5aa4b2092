"""The cube method of balanced sampling (Deville and Tillé, 2004), balancing on unit size.

A sample is a vertex of the unit cube, and the inclusion probabilities are a point inside it. A
random walk moves the point to a vertex while preserving the expected unit count and expected total
size. Each step has zero mean, so every unit's inclusion probability is preserved.
"""

from collections import deque
from collections.abc import Sequence
from random import Random

_TOLERANCE = 1e-9


def run_flight_phase(probs: list[float], sizes: Sequence[int], rng: Random) -> None:
    """Move all but at most two `probs` to 0 or 1 in place, preserving expected count and size.

    Each step shifts probability between the two largest undecided units and uses the smallest to
    balance the count. Large units are therefore decided first, which keeps rounding error small.
    """
    undecided = deque(
        sorted(_undecided_units(probs, range(len(probs))), key=sizes.__getitem__)
    )
    while len(undecided) > 2:
        units = undecided.pop(), undecided.pop(), undecided.popleft()
        a, b, c = (sizes[unit] for unit in units)
        # The cross product of (1, 1, 1) and the sizes is in the null space of both constraints.
        _random_walk_step(
            probs, units, (b - c, c - a, a - b) if a != c else (1, -1, 0), rng
        )
        undecided.extend(_undecided_units(probs, (units[1], units[0])))
        undecided.extendleft(_undecided_units(probs, units[2:]))


def run_landing_phase(probs: list[float], sizes: Sequence[int], rng: Random) -> None:
    """Resolve the units left undecided by `run_flight_phase`, updating `probs` in place.

    One more step relaxes the count constraint while preserving the total size. The last unit is
    then rounded to 0 or 1, which changes the total by at most half of that unit's size.
    """
    units = _undecided_units(probs, range(len(probs)))
    if len(units) == 2:
        a, b = (sizes[unit] for unit in units)
        _random_walk_step(probs, units, (b, -a) if a or b else (1, -1), rng)
    for unit in units:
        probs[unit] = float(probs[unit] >= 0.5)


def _undecided_units(probs: list[float], units: Sequence[int]) -> list[int]:
    return [unit for unit in units if 0 < probs[unit] < 1]


def _random_walk_step(
    probs: list[float], units: Sequence[int], direction: Sequence[int], rng: Random
) -> None:
    """Take a zero-mean step along or against `direction` until a probability reaches 0 or 1."""
    active = [(unit, coeff) for unit, coeff in zip(units, direction) if coeff]
    max_forward = min(((coeff > 0) - probs[unit]) / coeff for unit, coeff in active)
    max_back = min((probs[unit] - (coeff < 0)) / coeff for unit, coeff in active)
    step = (
        max_forward if rng.random() * (max_forward + max_back) < max_back else -max_back
    )
    for unit, coeff in active:
        prob = probs[unit] + step * coeff
        probs[unit] = prob if _TOLERANCE < prob < 1 - _TOLERANCE else float(round(prob))
