"""Parsing and format-preserving permutation of dates in common formats."""

from __future__ import annotations

import re
from datetime import date, timedelta

from shelfcast.llm.privacy.feistel import FeistelPermutation

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Hard-code the English month names so they do not depend on the executor's locale.
MONTHS = "January February March April May June July August September October November December".split()

_SHORT_MONTHS = [name[:3] for name in MONTHS]
_MONTH_PATTERN = f"(?:{'|'.join(MONTHS + _SHORT_MONTHS)})"
_FIELD_PATTERN = re.compile(r"\w+")
_YEAR_FIRST = ("year", "month", "day")
_DAY_FIRST = ("day", "month", "year")
_MONTH_FIRST = ("month", "day", "year")

# Maps each date pattern to its possible field orders. The first order that yields a valid date is used.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": [_YEAR_FIRST],
    r"\d{4}/\d\d/\d\d": [_YEAR_FIRST],
    r"\d\d?\.\d\d?\.\d{4}": [_DAY_FIRST],
    r"\d\d?/\d\d?/\d{4}": [_MONTH_FIRST, _DAY_FIRST],
    r"\d\d-\d\d-\d{4}": [_DAY_FIRST, _MONTH_FIRST],
    rf"\d\d? {_MONTH_PATTERN} \d{{4}}": [_DAY_FIRST],
    rf"{_MONTH_PATTERN} \d\d?,? \d{{4}}": [_MONTH_FIRST],
}
DATE_PATTERN = "|".join(_DATE_FORMATS)


def permute_date(written: str, permutation: FeistelPermutation) -> str | None:
    """Return a permuted date with the same format and length, or ``None`` if ``written`` is invalid or out of range.

    The permutation applies to the date value, so a date maps consistently across all formats that can
    represent every date. Formats with a one-digit field, a full month name or a fallback field order
    cannot, so they use cycle walking until a date fits.
    """
    if (parsed := _parse_date(written)) is None:
        return None
    day, field_order = parsed
    while True:
        day = FIRST_DAY + timedelta(
            permutation.number((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1)
        )
        pseudonym = _format_date_like(written, field_order, day)
        if _widths(pseudonym) == _widths(written) and _parse_date(pseudonym) == (
            day,
            field_order,
        ):
            return pseudonym


def _parse_date(written: str) -> tuple[date, tuple[str, ...]] | None:
    fields = _FIELD_PATTERN.findall(written)
    values = [
        int(field) if field.isdigit() else _SHORT_MONTHS.index(field[:3]) + 1
        for field in fields
    ]
    for field_order in next(
        orders
        for pattern, orders in _DATE_FORMATS.items()
        if re.fullmatch(pattern, written)
    ):
        try:
            day = date(**dict(zip(field_order, values, strict=True)))
        except ValueError:
            continue
        return (day, field_order) if FIRST_DAY <= day <= LAST_DAY else None
    return None


def _format_date_like(written: str, field_order: tuple[str, ...], day: date) -> str:
    values = (getattr(day, name) for name in field_order)

    def format_field(field: re.Match) -> str:
        value, width = next(values), len(field[0])
        return (
            f"{value:0{width}}"
            if field[0].isdigit()
            else (_SHORT_MONTHS if width == 3 else MONTHS)[value - 1]
        )

    return _FIELD_PATTERN.sub(format_field, written)


def _widths(written: str) -> list[int]:
    return [len(field) for field in _FIELD_PATTERN.findall(written)]
