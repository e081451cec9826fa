"""Values of distinct words, computed once and kept by a Python worker.

Most words of a text have been seen before, so what depends on a word alone
(its label scores, its pieces, its token ids) is worth keeping.  New words
of a batch are computed together.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa

#: Words that a worker keeps before it starts afresh, unless told otherwise.
MOST_WORDS = 250_000


class _Worker:
    """Set on a worker process only, where this class outlives a task."""


class KnownWords(dict):
    """Numbers of words in order of appearance; new ones wait in ``fresh``.

    ``values`` is free for what belongs to the words, by number.
    """

    def __init__(self, values: Any) -> None:
        self.fresh: list[bytes] = []
        self.values = values

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.fresh.append(word)
        return n

    def take_fresh(self) -> list[bytes]:
        fresh, self.fresh = self.fresh, []
        return fresh


def known_words(key: str, empty: Callable[[], Any], most: int = MOST_WORDS) -> KnownWords:
    """This worker's words for ``key``, which names what the values are computed with."""
    held = getattr(_Worker, "held", None)
    if held is None or held[0] != key or len(held[1]) > most or held[1].fresh:
        del held
        forget_words()
        held = _Worker.held = (key, KnownWords(empty()))
    return held[1]


def forget_words() -> None:
    """Free this worker's words for work that needs the memory, and return what is free to the system.

    Workers outlive their tasks.  Without this, memory that one stage has
    freed in pieces stays with the process while the next one runs.
    """
    _Worker.held = None
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def side_by_side(values: list[bytes], at: pa.Array, counts: np.ndarray) -> list[bytes]:
    """Rows of ``values`` joined without a gap: ``at`` numbers the values of all rows, ``counts`` says how many each has."""
    found = pa.array(values, pa.large_binary()).take(at)
    if not len(found):
        return [b""] * len(counts)
    _, offsets, data = found.buffers()
    cuts = np.frombuffer(offsets, np.int64, len(found) + 1)[np.cumsum([0, *counts])].tolist()
    data = memoryview(data or b"")
    return [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
