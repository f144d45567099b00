"""Tokenising long texts through a memory of their chunks.

Tokenizers split a text into pre-tokens before they merge anything, and no
pre-token reaches from visible characters into the white space after them. A
text can therefore be cut in front of every run of white space and each chunk
encoded alone. Words repeat, so most chunks are encoded once per worker and
then looked up.
"""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

# Characters with the Unicode property White_Space.
UNICODE_SPACE = "\t-\r \x85\xa0  -     　"
SPACED_CHUNK = re.compile(f"[{UNICODE_SPACE}]*[^{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+")
CHUNK_START = re.compile(f"(?<=[^{UNICODE_SPACE}])[{UNICODE_SPACE}]")

BLOCK_CHARS = 1_000_000
MEMORY_CHUNKS = 500_000


def blocks(texts: Iterable[str]) -> Iterator[tuple[int, str]]:
    """``(text number, part)`` pairs; long texts are cut where a chunk starts."""
    for i, text in enumerate(texts):
        at = 0
        while len(text) - at > BLOCK_CHARS and (cut := CHUNK_START.search(text, at + BLOCK_CHARS)):
            yield i, text[at : cut.start()]
            at = cut.start()
        yield i, text[at:]


class ChunkEncoder:
    """Encodes texts to token ids with ``encode_many``, which takes a list of
    chunks and returns the ids of each.

    ``keep_space`` says whether white space is part of the tokens; if not, the
    case of letters is not either. At most
    ``MEMORY_CHUNKS`` chunks are remembered; then the memory starts afresh.
    """

    def __init__(self, encode_many: Callable[[list[str]], Iterable[list[int]]], keep_space: bool):
        self.encode_many = encode_many
        self.keep_space = keep_space
        self.split = SPACED_CHUNK.findall if keep_space else lambda text: text.encode().lower().split()
        self.marks = (",", ".") if keep_space else (b",", b".")
        self.known: dict[str | bytes, bytes] = {}

    def _learn(self, chunks: set) -> None:
        new = chunks.difference(self.known)
        if len(self.known) + 2 * len(new) > MEMORY_CHUNKS:
            self.known, new = {}, chunks
        # A word and the comma or full stop behind it are separate pre-tokens.
        marked = {c for c in new if c[-1:] in self.marks and c[-2:-1].isalpha()}
        plain = list({c[:-1] for c in marked}.union(new - marked, self.marks).difference(self.known))
        texts = plain if self.keep_space else [c.decode() for c in plain]
        for chunk, ids in zip(plain, self.encode_many(texts), strict=True):
            self.known[chunk] = array("I", ids).tobytes()
        for chunk in marked:
            self.known[chunk] = self.known[chunk[:-1]] + self.known[chunk[-1:]]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        group: list[tuple[int, str]] = []
        size = 0
        done: list[bytes] = []
        current = 0
        for i, part in [*blocks(texts), (len(texts), "")]:
            group.append((i, part))
            size += len(part)
            if size < BLOCK_CHARS and i < len(texts):
                continue
            rows = [(k, self.split(p)) for k, p in group]
            # Encodings hold no cycles; looking for some among so many takes longer than it gives back.
            gc.disable()
            try:
                self._learn(set().union(*(chunks for _, chunks in rows)))
            finally:
                gc.enable()
            for k, chunks in rows:
                while current < k:
                    yield b"".join(done)
                    done, current = [], current + 1
                done.append(b"".join(map(self.known.__getitem__, chunks)))
            group, size = [], 0
