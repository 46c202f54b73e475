"""Replace PII with format-preserving pseudonyms.

A pseudonym depends only on the value and the key. Equal values therefore get the same pseudonym across
documents, tasks and runs without a lookup table or shuffle, distinct values never collide, and anyone
with the key can restore the originals. The permutation is not a certified cipher mode, and each value's
length and format remain visible: this is pseudonymisation, not anonymisation.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from shelfcast.llm.core.batches import (
    to_struct_array,
    make_text_udf,
    with_struct_fields,
)
from shelfcast.llm.privacy.feistel import FeistelPermutation
from shelfcast.llm.privacy.formats import PII_FORMATS

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
# Every PII format contains one of these characters and never spans lines, so other lines can be skipped.
_PII_PREFILTER_PATTERN = "[0-9@]"


class Pseudonymizer:
    """Pseudonymises the selected ``kinds`` of PII in text, or recovers the originals if ``restore`` is set."""

    def __init__(
        self,
        key: str | bytes,
        kinds: Collection[str] = tuple(PII_FORMATS),
        restore: bool = False,
    ) -> None:
        if not key:
            raise ValueError("the key must not be empty")
        if not kinds or set(kinds) - set(PII_FORMATS):
            raise ValueError(f"kinds must be some of {', '.join(PII_FORMATS)}")
        self._key = key.encode() if isinstance(key, str) else key
        self._step = -1 if restore else 1
        formats = {kind: fmt for kind, fmt in PII_FORMATS.items() if kind in kinds}
        patterns = (
            f"{fmt.before}(?P<{kind}>{fmt.value}){fmt.after}"
            for kind, fmt in formats.items()
        )
        self._pattern = re.compile("|".join(patterns), re.ASCII)
        self._telltale = re.compile(f"{_PII_PREFILTER_PATTERN}.*")

    def rewrite(self, text: str) -> tuple[str, list[dict]]:
        """Return the pseudonymised text, along with the ``kind`` and character span of each replacement."""
        segments, findings, last_end = [], [], 0
        for line_match in self._telltale.finditer(text):
            for kind, start, pseudonym in self._pseudonyms(
                text, text.rfind("\n", 0, line_match.start()) + 1, line_match.end()
            ):
                segments += text[last_end:start], pseudonym
                last_end = start + len(pseudonym)
                findings.append({"kind": kind, "start": start, "end": last_end})
        return "".join([*segments, text[last_end:]]), findings

    def rewrite_all(self, texts: pa.Array) -> pa.StructArray:
        candidate_mask = pc.match_substring_regex(
            texts, _PII_PREFILTER_PATTERN
        ).fill_null(False)
        results = [
            self.rewrite(text) for text in texts.filter(candidate_mask).to_pylist()
        ]
        rewritten = pc.replace_with_mask(
            texts, candidate_mask, pa.array([text for text, _ in results], texts.type)
        )
        findings_iter = (findings for _, findings in results)
        findings = pa.array(
            [
                next(findings_iter) if is_candidate else []
                for is_candidate in candidate_mask.to_pylist()
            ],
            _FINDINGS_TYPE,
        )
        return to_struct_array({"text": rewritten, "findings": findings})

    def _pseudonyms(
        self, text: str, start: int, stop: int
    ) -> Iterator[tuple[str, int, str]]:
        """Yield the kind, start offset and pseudonym of each valid value.

        An invalid match may contain a valid value, so the search resumes one character after its start.
        """
        while match := self._pattern.search(text, start, stop):
            kind = match.lastgroup
            pseudonym = PII_FORMATS[kind].rewrite(
                match[kind], FeistelPermutation(self._key, kind, self._step)
            )
            if pseudonym is None:
                start = match.start() + 1
            else:
                yield kind, match.start(kind), pseudonym
                start = match.end()


def pseudonymize(
    documents: DataFrame,
    key: str | bytes,
    kinds: Collection[str] = tuple(PII_FORMATS),
    restore: bool = False,
) -> DataFrame:
    """Pseudonymise PII in each row's full ``text``, and add or replace the ``findings`` column.

    Each finding has a ``kind`` and the zero-based character offsets ``start`` and ``end`` (exclusive) of its
    pseudonym. Text length is preserved. A null text stays null and has no findings. Rows are processed
    independently, so duplicates are kept, and all other columns pass through.
    """
    return_type = (
        "struct<text string, findings array<struct<kind string, start int, end int>>>"
    )
    rewrite_udf = make_text_udf(
        documents.sparkSession,
        Pseudonymizer(key, kinds, restore).rewrite_all,
        return_type,
    )
    return with_struct_fields(
        documents, rewrite_udf(make_valid_utf8("text")), "text", "findings"
    )
