from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from ordermill.llm import presets
from ordermill.llm.encoding import tokenizer_file


@pytest.fixture(scope="session")
def encoder():
    return presets.encoder()


@pytest.fixture(scope="session")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
