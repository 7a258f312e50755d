"""Terms of whole texts by one translate table: letters lowered, separators blanked, then one split."""

from __future__ import annotations

import string


def table(kept: str = "") -> bytes:
    """A table for ``terms_of`` that keeps ASCII letters, bytes beyond ASCII and the given characters."""
    keep = set((string.ascii_letters + kept).encode()) | set(range(128, 256))
    return bytes(b if b in keep else 32 for b in range(256)).lower()


def terms_of(text: str | None, by: bytes) -> list[bytes]:
    """The terms of a text in order, as UTF-8; only A-Z are lower-cased. Null has none."""
    return text.encode().translate(by).split() if text else []
