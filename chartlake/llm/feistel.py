"""Keyed permutations of the integers in [0, bound), using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). This is not a certified mode
such as FF1, and like any deterministic pseudonymization it reveals which values are equal.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_ROUNDS = 10

# Minimum half-block width, because Feistel networks on very few bits have poor diffusion.
_MIN_HALF_BITS = 4


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by the key, tweak and bound. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def number(self, tweak: str, value: int, bound: int) -> int:
        """Permute ``value`` over a power-of-four domain, cycle walking until it is below ``bound``."""
        half_bits = max(_MIN_HALF_BITS, ((bound - 1).bit_length() + 1) // 2)
        half_bytes = (half_bits + 7) // 8
        mask = (1 << half_bits) - 1
        prefix = hashlib.sha256(self.key).digest() + f"{tweak}/{bound}/".encode()
        rounds = range(_ROUNDS)[:: -1 if self.inverse else 1]
        while True:
            halves = [value >> half_bits, value & mask]
            for round_index in rounds:
                message = (
                    prefix
                    + bytes([round_index])
                    + halves[round_index % 2].to_bytes(half_bytes)
                )
                round_output = int.from_bytes(
                    hashlib.shake_256(message).digest(half_bytes)
                )
                halves[1 - round_index % 2] ^= round_output & mask
            value = halves[0] << half_bits | halves[1]
            if value < bound:
                return value

    def choices(
        self, tweak: str, values: Sequence, domains: Sequence[Sequence]
    ) -> list:
        """Permute several values as one mixed-radix integer, keeping each within its own domain."""
        encoded = 0
        for value, domain in zip(values, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.number(tweak, encoded, math.prod(map(len, domains)))
        permuted = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
