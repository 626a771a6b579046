"""A seeded permutation of 0..n-1 that is computed per number, without a table or a sort.

A Feistel network permutes a square of side m, the smallest with m * m >= n. A result outside
0..n-1 is permuted again until it falls inside (cycle walking), which keeps the map one-to-one.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit numbers with a key (multiply and xor-shift)."""
    x = x + np.uint64((key * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _side(n: np.ndarray) -> np.ndarray:
    side = np.sqrt(n.astype(np.float64)).astype(np.uint64)
    side += side * side < n
    return np.maximum(side, np.uint64(1))


def _walk(numbers, n, seed: int, step) -> np.ndarray:
    numbers = np.array(numbers, dtype=np.uint64, ndmin=1)
    n = np.broadcast_to(np.asarray(n, dtype=np.uint64), numbers.shape)
    if (numbers >= n).any():
        raise ValueError("numbers to permute must be below n")
    side, outside = _side(n), np.arange(len(numbers))
    with np.errstate(over="ignore"):
        while len(outside):
            numbers[outside] = step(numbers[outside], side[outside], seed)
            outside = outside[numbers[outside] >= n[outside]]
    return numbers.astype(np.int64)


def _forward(x: np.ndarray, side: np.ndarray, seed: int) -> np.ndarray:
    left, right = x // side, x % side
    for r in range(ROUNDS):
        left, right = right, (left + _mix(right, seed * ROUNDS + r + 1) % side) % side
    return left * side + right


def _backward(x: np.ndarray, side: np.ndarray, seed: int) -> np.ndarray:
    left, right = x // side, x % side
    for r in reversed(range(ROUNDS)):
        left, right = (right + side - _mix(left, seed * ROUNDS + r + 1) % side) % side, left
    return left * side + right


def permute(numbers, n, seed: int) -> np.ndarray:
    """Where each number of 0..n-1 goes. `n` may differ from number to number."""
    return _walk(numbers, n, seed, _forward)


def restore(places, n, seed: int) -> np.ndarray:
    """The inverse of `permute`: which number is at each place."""
    return _walk(places, n, seed, _backward)
