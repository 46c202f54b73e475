"""Keyed permutations over a domain of any size, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Sequence

ROUNDS = 10


class FeistelPermutation:
    """A family of permutations derived from a secret key. ``step=-1`` is the inverse of ``step=1``.

    Each value is encrypted, incremented by ``step`` and decrypted. This makes the permutation a single
    cycle over the whole domain, so no value maps to itself.
    """

    def __init__(self, key: bytes, tweak: str, step: int = 1) -> None:
        self._keyed = hashlib.shake_256(
            hashlib.sha256(key).digest() + hashlib.sha256(tweak.encode()).digest()
        )
        self._step = step

    def number(self, value: int, domain_size: int) -> int:
        return self._walk(
            (self._walk(value, domain_size, 1) + self._step) % domain_size,
            domain_size,
            -1,
        )

    def symbols(self, symbols: Sequence, alphabets: Sequence[Sequence]) -> list:
        """Permute a sequence as one mixed-radix number, keeping each symbol within its position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)))
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def text(
        self,
        text: str,
        char_classes: Sequence[str],
        is_valid: Callable[[str], object] = lambda _: True,
    ) -> str:
        """Permute the characters in ``char_classes``, preserving the format and repeating until ``is_valid`` passes.

        Other characters are unchanged and do not affect the result, so ``555-0100`` and ``555 0100`` get the same digits.
        """
        alphabet_by_char = {
            char: alphabet for alphabet in char_classes for char in alphabet
        }
        positions = [pos for pos, char in enumerate(text) if char in alphabet_by_char]
        alphabets = [alphabet_by_char[text[pos]] for pos in positions]
        chars = list(text)
        while True:
            for pos, char in zip(
                positions,
                self.symbols([chars[pos] for pos in positions], alphabets),
                strict=True,
            ):
                chars[pos] = char
            if is_valid(permuted := "".join(chars)):
                return permuted

    def _walk(self, value: int, domain_size: int, direction: int) -> int:
        """Apply the Feistel network on a square domain, cycle walking until the result is below ``domain_size``."""
        modulus = math.isqrt(domain_size - 1) + 1
        byte_width = modulus.bit_length() // 8 + 1
        keyed_hash = self._keyed.copy()
        keyed_hash.update(domain_size.to_bytes(2 * byte_width))
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in range(ROUNDS)[::direction]:
                hasher = keyed_hash.copy()
                hasher.update(
                    bytes([round_idx]) + halves[1 - round_idx % 2].to_bytes(byte_width)
                )
                halves[round_idx % 2] = (
                    halves[round_idx % 2]
                    + direction * int.from_bytes(hasher.digest(byte_width + 8))
                ) % modulus
            if (value := halves[0] * modulus + halves[1]) < domain_size:
                return value
