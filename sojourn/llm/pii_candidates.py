"""Regex-based detection of candidate PII spans.

*Base* spans pass a strict pattern and validator, and are always treated as PII. Looser patterns
generate additional *candidates*, on which the labelers vote. All patterns run in linear time.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

KINDS = ("email", "ip", "card", "phone", "national_id", "secret", "address", "name")

# ``value`` is the matched text; it and the surrounding context are only used by the labelers.
CANDIDATES = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
            "byte_start": pa.int32(),
            "byte_end": pa.int32(),
            "passes_luhn": pa.bool_(),
            "value": pa.string(),
            "before": pa.string(),
            "after": pa.string(),
        }
    )
)
_CONTEXT_LENGTH = 40


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value)


def _is_phone(value: str) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


class _PatternDetector(NamedTuple):
    """A pattern, a cheap prefilter (``hint``) with no false negatives, and a base span validator."""

    kind: str
    hint: str
    pattern: str
    check: Callable[[str], bool] | None = None


_NUMBER = "[0-9][ ().-]*[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r"[\[(][Aa][Tt][\])]"
_DOT = r"[\[(][Dd][Oo][Tt][\])]"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}"

# Base detectors run first; other matches are dropped if they overlap an earlier span.
_DETECTORS = (
    _PatternDetector(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    _PatternDetector("ip", _NUMBER, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    _PatternDetector("card", _NUMBER, r"[0-9](?:[ -]?[0-9])++", _is_card),
    _PatternDetector("phone", _NUMBER, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    _PatternDetector(
        "email",
        _AT,
        rf"\b[\w.+-]{{1,64}} ?{_AT} ?[\w-]{{1,63}}(?:(?: ?{_DOT} ?|\.)[\w-]{{1,63}})+",
    ),
    _PatternDetector("ip", "[=:]", r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b"),
    _PatternDetector(
        "card",
        _NUMBER,
        r"(?<![\w.-])[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})\b",
    ),
    _PatternDetector(
        "national_id", _NUMBER, r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
    ),
    _PatternDetector(
        "phone",
        _NUMBER,
        r"(?<![\w+.-])[+(]?[0-9]{1,4}(?:\)?[ .-]\(?[0-9]{2,4}){2,5}(?![\w-])",
    ),
    _PatternDetector(
        "secret",
        "AKIA|_",
        r"\b(?:AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|sk_live_\w{24,99})\b",
    ),
    _PatternDetector(
        "secret",
        "[=:]",
        r"""(?i)(?:password|passwd|pwd|token|secret|key)["']? ?[=:] ?["']?\K[^\s"']{6,}""",
    ),
    _PatternDetector(
        "address", r"[0-9] \p{Lu}", rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b"
    ),
    _PatternDetector(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}",
        rf"\b{_CAPITALISED}(?: \p{{Lu}}\.)? {_CAPITALISED}\b(?! \p{{Lu}}\p{{Ll}})",
    ),
)
_COMPILED_PATTERNS = {
    detector: regex.compile(detector.pattern) for detector in _DETECTORS
}
_PREFILTER_PATTERNS = sorted({detector.hint for detector in _DETECTORS})


def _find_matches(
    text: str, matched_hints: set[str]
) -> Iterator[tuple[_PatternDetector, int, int]]:
    covered = bytearray(len(text))
    for detector in (
        detector for detector in _DETECTORS if detector.hint in matched_hints
    ):
        for match in _COMPILED_PATTERNS[detector].finditer(text):
            start, end = match.span()
            if (
                detector.check(match[0])
                if detector.check
                else not any(covered[start:end])
            ):
                covered[start:end] = b"\1" * (end - start)
                yield detector, start, end


def _build_candidate_records(text: str, matched_hints: set[str]) -> list[dict]:
    matches = list(_find_matches(text, matched_hints))
    char_offsets = sorted({0, *(offset for _, *span in matches for offset in span)})
    byte_lengths = (
        len(text[start:end].encode()) for start, end in pairwise(char_offsets)
    )
    byte_offsets = dict(zip(char_offsets, accumulate(byte_lengths, initial=0)))
    return [
        {
            "kind": detector.kind,
            "start": start,
            "end": end,
            "is_base": detector.check is not None,
            "byte_start": byte_offsets[start],
            "byte_end": byte_offsets[end],
            "passes_luhn": detector.kind == "card" and _passes_luhn(text[start:end]),
            "value": text[start:end],
            "before": text[max(0, start - _CONTEXT_LENGTH) : start],
            "after": text[end : end + _CONTEXT_LENGTH],
        }
        for detector, start, end in matches
    ]


def propose(texts: pa.Array) -> pa.Array:
    """Return the base and candidate spans of each text as an array of type ``CANDIDATES``."""
    hint_mask = np.column_stack(
        [pc.match_substring_regex(texts, hint) for hint in _PREFILTER_PATTERNS]
    )
    candidates = [[]] * len(texts)
    for row in np.flatnonzero(hint_mask.any(axis=1)):
        matched_hints = {
            hint
            for hint, is_match in zip(_PREFILTER_PATTERNS, hint_mask[row])
            if is_match
        }
        candidates[row] = _build_candidate_records(texts[row].as_py(), matched_hints)
    return pa.array(candidates, CANDIDATES)
