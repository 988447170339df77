"""Token ids of whole texts from the file of a byte-level tokenizer."""

from __future__ import annotations

import json
from functools import cache

# How this kind of tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else one after the first 256."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Ids as little-endian 32-bit integers, equal to those of the tokenizer in the file.

    The vocabulary lists merged pieces in the order of their merges, so the ids
    serve as ranks for tiktoken, which is much faster. Only texts that hold the
    string of a special token go through the tokenizer itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = _letters()
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocabulary.items() if piece not in self.special}
        self.fast = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of a text, as bytes."""
        import numpy as np

        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


@cache
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once for all tasks that a Python worker runs."""
    return ByteBpe(path)
