from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from geocyte.llm.bpe import automaton, encode_documents, read_definition
from geocyte.llm.token_counts import line_token_counts


def _library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_a_full_word_cache_starts_afresh(monkeypatch):
    monkeypatch.setattr("geocyte.llm.bpe.KEPT_WORDS", 3)
    monkeypatch.setattr("geocyte.llm.bpe.KEPT_STEPS", 3)
    text = "several different words follow each other in this sentence"
    assert np.frombuffer(automaton(read_definition()).encode(text), "<u4").tolist() == _library().encode(text).ids
