"""Words of whole texts, for scans that look for wording rather than spelling."""

from __future__ import annotations

import re

# Digits, a-z and everything beyond ASCII belong to words; A-Z are lower-cased and the rest ends a word.
_FOLD = bytes(
    c + 32 if chr(c) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    """The words of a text as lower-cased UTF-8; none for a null text."""
    return (text or "").encode().translate(_FOLD).split()


def word_spans(text: str) -> list[tuple[int, int]]:
    """Where each of ``words(text)`` starts and ends, in characters."""
    return [m.span() for m in _WORD.finditer(text)]
