"""Keyed permutations of small domains for format-preserving encryption."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

T = TypeVar("T")

ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A keyed permutation of ``range(size)`` for any size and tweak; ``step=-1`` gives the
    inverse. See Black and Rogaway (2002), "Ciphers with Arbitrary Finite Domains"."""

    key: bytes = field(repr=False)
    step: int = 1

    def move(self, value: int, size: int, tweak: str) -> int:
        """Return the next value in a keyed cyclic order, so that no value maps to itself."""
        modulus = math.isqrt(size - 1) + 1
        keyed_hash = hashlib.shake_256(
            hashlib.sha256(self.key).digest() + f"{tweak}/{size}/".encode()
        )

        def round_function(round_index: int, half: int) -> int:
            state = keyed_hash.copy()
            state.update(f"{round_index}/{half}".encode())
            return int.from_bytes(state.digest(modulus.bit_length() // 8 + 16))

        def encrypt(value: int) -> int:
            left, right = divmod(value, modulus)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            return left * modulus + right

        def decrypt(value: int) -> int:
            left, right = divmod(value, modulus)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            return left * modulus + right

        position = cycle_walk(value, encrypt, lambda result: result < size)
        return cycle_walk(
            (position + self.step) % size, decrypt, lambda result: result < size
        )

    def move_each(
        self, items: Sequence[T], domains: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute a sequence as one mixed-radix integer, keeping each item in its own domain."""
        value = 0
        for item, domain in zip(items, domains, strict=True):
            value = value * len(domain) + domain.index(item)
        value = self.move(value, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            value, index = divmod(value, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def cycle_walk(value: T, permute: Callable[[T], T], is_valid: Callable[[T], bool]) -> T:
    """Restrict a permutation to valid values by reapplying it until the result is valid again."""
    value = permute(value)
    while not is_valid(value):
        value = permute(value)
    return value
