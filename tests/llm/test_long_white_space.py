"""Very long white space, which makes the fast encoder give up, has the same ids as in the tokenizers library."""

from __future__ import annotations

import numpy as np
import pytest
import tokenizers

from pomona.llm.queries import tokenizer_file
from pomona.llm.tokens import encoder


@pytest.mark.parametrize("space", [" ", "\n", " \n"])
def test_ids_of_two_million_spaces(space):
    path = tokenizer_file("byte_bpe_50k.json")
    text = "a" + space * (2_000_000 // len(space)) + "b c"
    want = tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.array_equal(encoder(path)(text), want)
