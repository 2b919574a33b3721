"""Token ids of byte-level BPE vocabularies, from the vocabulary's JSON file."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable

import numpy as np

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


LONGEST_SPACE = 100_000
"""The fast encoder gives up on longer runs of white space."""


def _has_long_space(text: str) -> bool:
    return len(text) > LONGEST_SPACE and any(m.end() - m.start() > LONGEST_SPACE for m in re.finditer(r"\s+", text))


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


@functools.cache
def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from text to ids, the same as the ``tokenizers`` library's without added special tokens.

    Where a vocabulary's merges stand in the order of their ids, ``tiktoken``
    gives these ids several times faster. Other vocabularies, and texts that
    spell out a special token or hold very long white space, go through ``tokenizers`` itself.
    """
    import tiktoken
    import tokenizers

    with open(vocabulary, encoding="utf-8") as f:
        parts = json.load(f)
    reference = tokenizers.Tokenizer.from_str(json.dumps(parts))
    slow = lambda text: np.array(reference.encode(text, add_special_tokens=False).ids, np.uint32)
    model, special = parts["model"], [t["content"] for t in parts["added_tokens"]]
    ids = model.get("vocab", {})
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model.get("merges", [])]
    before = parts["pre_tokenizer"] or {}
    plain = parts["normalizer"] is None and before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
    if not plain or any(ids[m] != 256 + n for n, m in enumerate(merged)):
        return slow
    known = _bytes_of_characters()
    ranks = {bytes(known[c] for c in token): i for token, i in ids.items() if token not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: slow(text) if any(s in text for s in special) or _has_long_space(text) else np.array(fast.encode_ordinary(text), np.uint32)
