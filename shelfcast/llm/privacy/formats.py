"""Detection patterns, validation and format-preserving pseudonymisation for each kind of PII.

Every rewrite function returns a valid value of the same kind and length, or ``None`` if the match is invalid.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from ipaddress import IPv6Address
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from shelfcast.llm.privacy.dates import DATE_PATTERN, permute_date
from shelfcast.llm.privacy.feistel import FeistelPermutation

_DIGITS = (digits,)
_HEXADECIMAL = (digits, "abcdef")
_ALPHANUMERIC = (digits, ascii_lowercase, ascii_uppercase)
# IPv4 octet ranges, keyed by number of digits.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def passes_luhn(number: str) -> bool:
    digit_values = [int(char) for char in reversed(number) if char in digits]
    return (
        sum(digit_values[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digit_values[1::2])
    ) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _pseudonymize_card(number: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymise a card number, preserving the first digit, which identifies the card network.

    A 16-digit number that fails the Luhn check is treated as a mistyped card number.
    """
    if not passes_luhn(number) and sum(char in digits for char in number) != 16:
        return None

    def compute_check_digit(payload: str) -> int:
        return next(digit for digit in range(10) if passes_luhn(f"{payload}{digit}"))

    check_digit_offset = int(number[-1]) - compute_check_digit(number[:-1])
    payload = number[0] + permutation.text(number[1:-1], _DIGITS)
    return f"{payload}{(compute_check_digit(payload) + check_digit_offset) % 10}"


def _pseudonymize_iban(iban: str, permutation: FeistelPermutation) -> str | None:
    if iban_remainder(iban) != 1:
        return None
    country = iban[:2]
    account = permutation.text(iban[4:], _ALPHANUMERIC)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _pseudonymize_ssn(number: str, permutation: FeistelPermutation) -> str | None:
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)").match
    return (
        permutation.text(number, _DIGITS, is_valid_ssn)
        if is_valid_ssn(number)
        else None
    )


def _pseudonymize_phone(number: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymise a phone number, preserving the country code.

    A North American number gets the same pseudonym with or without its country code. Its area code cannot
    start with 0 or 1, so such numbers are accepted only with a leading plus sign, and that digit is preserved.
    """
    if re.match(r"\+[2-9]", number):
        return number[:3] + permutation.text(number[3:], _DIGITS)
    start = [pos for pos, char in enumerate(number) if char in digits][-10]
    has_area_code = re.compile("[2-9]").match
    if has_area_code(number[start:]):
        return number[:start] + permutation.text(number[start:], _DIGITS, has_area_code)
    if number.startswith("+"):
        return number[: start + 1] + permutation.text(number[start + 1 :], _DIGITS)
    return None


def _pseudonymize_ipv4(address: str, permutation: FeistelPermutation) -> str | None:
    parts = address.split(".")
    octets = [int(part) for part in parts]
    alphabets = [_OCTETS[len(part)] for part in parts]
    if any(
        octet not in alphabet for octet, alphabet in zip(octets, alphabets, strict=True)
    ):
        return None
    return ".".join(map(str, permutation.symbols(octets, alphabets)))


def _pseudonymize_ipv6(address: str, permutation: FeistelPermutation) -> str | None:
    try:
        IPv6Address(address)
    except ValueError:
        return None
    return _pseudonymize_hex(address, permutation)


def _pseudonymize_hex(address: str, permutation: FeistelPermutation) -> str | None:
    return (
        _permute_preserving_case(address, _HEXADECIMAL, permutation)
        if _has_digit(address)
        else None
    )


def _pseudonymize_email(address: str, permutation: FeistelPermutation) -> str:
    """Pseudonymise an email address, preserving the top-level domain."""
    prefix, dot, tld = address.rpartition(".")
    return _permute_preserving_case(prefix, _ALPHANUMERIC, permutation) + dot + tld


def _permute_preserving_case(
    value: str, char_classes: Sequence[str], permutation: FeistelPermutation
) -> str:
    """Permute a case-insensitive value, then restore its original capitalisation."""
    permuted = permutation.text(value.lower(), char_classes)
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(value, permuted, strict=True)
    )


def _pseudonymize_access_key(key: str, permutation: FeistelPermutation) -> str:
    return key[:4] + permutation.text(key[4:], _ALPHANUMERIC)


def _pseudonymize_secret(secret: str, permutation: FeistelPermutation) -> str | None:
    """Pseudonymise a secret. Values without digits are assumed to be prose or variable names and are skipped."""
    return permutation.text(secret, _ALPHANUMERIC) if _has_digit(secret) else None


def _has_digit(value: str) -> bool:
    return any(char in digits for char in value)


# Avoid matching a number inside a longer word, decimal or hyphenated code.
_BEFORE = r"(?<![\w+])(?<!\d[.-])"
_AFTER = r"(?!\w|[.-]\d)"
_HEX = r"[\dA-Fa-f]"
_GROUP_LOOKAROUNDS = r"(?<!\w)(?<![\d:][:-])", r"(?!\w|[.:-][\w:])"
_MAILBOX = r"[\wÀ-ÿ.%+-]"
_DOMAIN = r"(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}"
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']? ?[=:] ?[\"']?"
)
_PHONE_PATTERNS = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    r"\+1 ?\d{3} ?\d{3}[ -]?\d{4}",
    r"\+[2-9](?:[ -]?\d){7,12}",
)


class PiiFormat(NamedTuple):
    """Regex patterns for a PII value and its surrounding context, plus the function that rewrites the value."""

    value: str
    rewrite: Callable[[str, FeistelPermutation], str | None]
    before: str = _BEFORE
    after: str = _AFTER


# Order matters: if several kinds match at the same position, the first takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        rf"{_MAILBOX}{{1,64}}@{_DOMAIN}", _pseudonymize_email, f"(?<!{_MAILBOX})", r"\b"
    ),
    "secret": PiiFormat(
        r"[\w+/-]{8,512}",
        _pseudonymize_secret,
        _SECRET_ASSIGNMENT_PATTERN,
        rf"(?![\w+/-]|{_MAILBOX}{{0,64}}@{_DOMAIN})",
    ),
    "access_key": PiiFormat(r"A[KS]IA[A-Z\d]{16}", _pseudonymize_access_key),
    "iban": PiiFormat(
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}| [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        r"[2-6]\d{12,18}|\d{16}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip_address": PiiFormat(r"(?:\d{1,3}\.){3}\d{1,3}", _pseudonymize_ipv4),
    "mac_address": PiiFormat(
        "|".join(separator.join([_HEX * 2] * 6) for separator in ":-"),
        _pseudonymize_hex,
        *_GROUP_LOOKAROUNDS,
    ),
    "ipv6_address": PiiFormat(
        rf"{_HEX}{{1,4}}(?:::?{_HEX}{{1,4}}){{2,7}}",
        _pseudonymize_ipv6,
        *_GROUP_LOOKAROUNDS,
    ),
    "date": PiiFormat(DATE_PATTERN, permute_date, after=r"(?![./-]?\d)"),
    "phone": PiiFormat("|".join(_PHONE_PATTERNS), _pseudonymize_phone),
}
