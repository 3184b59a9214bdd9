"""Tokenizer files: read once by the driver, sent to the tasks, loaded once per worker process."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file in ``folder``, by default that of the variable TOKENIZER_DIR.

    The file is a few megabytes whatever the corpus holds, so the content may be
    broadcast; executors need no copy of the folder.
    """
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


class BoundedCache(dict):
    """Results of ``compute`` by key; starts afresh when full, so its memory is bounded."""

    def __init__(self, compute, most: int = 800_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value
