"""Words of texts, as bytes."""

from __future__ import annotations

# Letters A-Z become lower case; every other ASCII character but letters and digits parts words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters and digits and of any
    character beyond ASCII, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()
