"""Counts that describe one text: words, symbols, repeated lines and passages.

Words are runs of characters other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return).  A null text counts as empty,
and every count of an empty text is 0.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Each count is a long.
COUNTS = (
    "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_ended_lines", "n_distinct_words", "n_upper", "n_lower", "n_digits",
    "n_shouts", "longest_word",
)

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_DIGITS = b"0123456789"


def repeated_window_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a window of ``width`` words that the text holds at least twice.

    Words are numbered by first occurrence; windows are then numbered one word
    wider at a time, so equal numbers always mean equal windows.
    """
    n = len(words)
    if n <= width:
        return 0
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    windows = ids
    for k in range(1, width):
        windows = windows[:-1] * n + ids[k:]
        distinct, windows, times = np.unique(windows, return_inverse=True, return_counts=True)
        if len(distinct) == len(windows):
            return 0
    starts = np.flatnonzero(times[windows] > 1)
    if not len(starts):
        return 0
    return width + int(np.minimum(np.diff(starts), width).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    without = lambda letters: len(data) - len(data.translate(None, letters))
    return (
        len(text),
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        sum(line.rstrip(SPACES).endswith((".", "!", "?", ":", '"', "”", "»")) for line in lines),
        len(set(words)),
        without(_UPPER),
        without(_LOWER),
        without(_DIGITS),
        text.count("!"),
        max(map(len, words), default=0),
    )


def counts_of(text: Column) -> Column:
    """A struct with every count of ``COUNTS`` for a text column."""
    kinds = [pa.int64()] * len(COUNTS)

    def counts(texts: pa.Array) -> pa.Array:
        rows = [text_counts(t) for t in texts.to_pylist()]
        columns = zip(*rows) if rows else [[]] * len(COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=COUNTS)

    schema = "struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">"
    return F.arrow_udf(counts, schema).asNondeterministic()(text)
