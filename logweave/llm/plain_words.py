"""Lower-case words of one text, as bytes.

A word is a run of ASCII letters, digits and characters beyond ASCII.  Only A-Z are lower-cased.
"""

from __future__ import annotations

from logweave.llm.words import LOWER, NOT_ALPHANUMERIC

_FOLD = bytes(0x20 if NOT_ALPHANUMERIC[b] else int(b) for b in LOWER)


def plain_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order; null has none."""
    return text.encode().translate(_FOLD).split() if text else []
