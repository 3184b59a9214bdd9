"""Handing on Arrow results in small parts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

#: Bytes after which a part is handed on.
PART_BYTES = 4 << 20


def in_parts(values: Iterable[bytes | str | None], size: int = PART_BYTES) -> Iterator[list]:
    """``values`` in lists of about ``size`` bytes, or characters; a single value is never split.

    A batch may grow many times over when its values are computed, so a task
    that hands on its results part by part never holds them all.
    """
    part, held = [], 0
    for value in values:
        part.append(value)
        held += len(value or "")
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part
