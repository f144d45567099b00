"""Encoders over tokenizer files, one per worker process and file."""

from __future__ import annotations

import functools
import os
import re

from logsieve.llm.chunks import ChunkEncoder

# Words of common Latin letters: no normaliser changes them and no pattern splits them.
SPACED_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LOWER_WORD = re.compile("[a-zß-öø-ÿ]+")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the rest follow U+0100."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(0x100 + k) for k, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def library_encoder(path: str, keep_space: bool) -> ChunkEncoder:
    """Encoder of a ``tokenizers`` JSON file with byte-level letters.

    The strings of special tokens in a text are ordinary text, so a document
    cannot end itself. ``keep_space`` is true for vocabularies with spaces, which
    keep the case of letters; the others drop both. Simple words go to the
    merging model straight away, all else through the whole tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    merger = Tokenizer(whole.model)
    simple, letters = SPACED_WORD if keep_space else LOWER_WORD, {k: v for k, v in byte_letters().items() if k != 10}

    def encode_many(chunks: list[str]) -> list[list[int]]:
        places: tuple[list[int], list[int]] = ([], [])
        for k, chunk in enumerate(chunks):
            places[simple.fullmatch(chunk) is None].append(k)
        words, rest = ([chunks[k] for k in found] for found in places)
        # No word holds a line feed, so all are mapped as one text.
        mapped = "\n".join(words).encode().decode("latin-1").translate(letters).split("\n") if words else []
        out: list = [None] * len(chunks)
        for found, encoder, texts in ((places[0], merger, mapped), (places[1], whole, rest)):
            for k, encoding in zip(found, encoder.encode_batch_fast(texts, add_special_tokens=False), strict=True):
                out[k] = encoding.ids
        return out

    return ChunkEncoder(encode_many, keep_space)
