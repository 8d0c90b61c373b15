"""SetSketch registers: small, mergeable summaries of sets that keep their likeness.

Each element of a set draws one exponential value for every register, in
rising order and with the registers in an order of its own. A register keeps
the smallest value that any element draws for it, truncated to exponentially
spaced steps. The registers of a union are the larger ones of its parts, and
two sets agree in a register about as often as in their elements (Ertl,
"SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.words import mix

REGISTERS = 128
#: Ratio of neighbouring steps; so near 1, registers of different sets rarely agree by chance.
STEP = 1.001
TOP = (1 << 16) - 1
#: Scale of the drawn values, which keeps registers within their range for sets of 1 to 2^60 elements.
RATE = 20.0


def sketches(elements: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """Registers of several sets at once; repeated elements change nothing.

    ``elements`` are 64-bit hashes, ``owner`` the set of each. An element
    leaves the draw once its next value can no longer lower any register of
    its set, so large sets cost little more than one value for each element.
    The registers of an empty set are 0.
    """
    least = np.full(sets * REGISTERS, np.inf)
    seat, stride = mix(elements ^ np.uint64(0xA5A5A5A5)), mix(elements ^ np.uint64(0x5A5A5A5A)) | np.uint64(1)
    for draw in range(REGISTERS):
        left = REGISTERS - draw
        noise = mix(elements + np.uint64(draw * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(11)
        value = np.log(REGISTERS / left) - np.log1p(noise * -(2.0**-53) / left)
        register = ((seat + np.uint64(draw) * stride) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(least, owner * REGISTERS + register, value)
        if left == 1:
            break
        open_sets = least.reshape(sets, REGISTERS).max(axis=1) > np.log(REGISTERS / (left - 1))
        stay = open_sets[owner]
        if not stay.any():
            break
        elements, owner, seat, stride = elements[stay], owner[stay], seat[stay], stride[stay]
    with np.errstate(divide="ignore"):
        steps = np.floor(1 - np.log(least / RATE) / np.log(STEP))
    return np.clip(steps, 0, TOP).astype(np.uint16).reshape(sets, REGISTERS)


def likeness(above: np.ndarray, below: np.ndarray, our_size: np.ndarray, their_size: np.ndarray) -> np.ndarray:
    """Likeliest Jaccard similarity of pairs of sets, given their sizes and their registers.

    ``above`` and ``below`` count the registers that are larger and smaller in
    the first set than in the second.

    With u and v the sets' shares of their joint size, a register is larger
    in the first set with probability p(u - v j), larger in the second with
    p(v - u j) and equal otherwise, where p(x) = -log_b(1 - x (b - 1) / b).
    The log-likelihood is concave in j, so a ternary search finds its top.
    """
    equal = REGISTERS - above - below
    u = our_size / np.maximum(our_size + their_size, 1)
    v = 1 - u

    def larger(x):
        return np.maximum(-np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP), 1e-12)

    def score(j):
        first, second = larger(u - v * j), larger(v - u * j)
        return above * np.log(first) + below * np.log(second) + equal * np.log(np.maximum(1 - first - second, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / np.maximum(v, 1e-12), v / np.maximum(u, 1e-12))
    for _ in range(40):
        third = (high - low) / 3
        rising = score(low + third) < score(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2
