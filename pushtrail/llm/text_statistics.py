"""Counts over one whole text that quality rules build on."""

from __future__ import annotations

import numpy as np

#: Words per window in which repetition is counted.
WINDOW = 5
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    # Number the windows word by word; renumbering keeps each step within 64 bits.
    windows, known = ids[:count], len(numbers)
    for k in range(1, width):
        if known * len(numbers) >= 2**62:
            _, windows = np.unique(windows, return_inverse=True)
            known = count
        windows, known = windows * len(numbers) + ids[k : k + count], known * len(numbers)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(count, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:count] += again
    edges[width : width + count] -= again
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """COUNTS of a text; a null has none.

    Words are runs without ASCII white space and their characters are code points.  Lines
    are those with a word; a duplicate line equals an earlier one.
    """
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    characters = len(data.translate(None, WHITE_SPACE + CONTINUATION_BYTES))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), characters, symbols, len(lines), len(lines) - len(set(lines)), repeated_words(words)
