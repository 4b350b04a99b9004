"""Encoding by words gives the ids that the tokenizers library gives for whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.text_arrays import text_slices
from starloom.llm.token_ids import TextEncoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ENCODERS = {f: TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], f), 7) for f in FILES}


def check(name: str, texts: list[str | None]) -> None:
    encoder = ENCODERS[name]
    ids, starts = encoder.encode(pa.array(texts, pa.string()))
    assert len(starts) == len(texts) + 1
    for i, text in enumerate(texts):
        whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids[starts[i] : starts[i + 1]].tolist() == [*whole, 7], repr(text)


@pytest.mark.parametrize("name", FILES)
def test_odd_texts(name):
    check(name, [
        None, "", " ", "  ", "a", " a", "a ", "a  b", "a   b", "a \n b", "\n", "a\n\nb c", "x.\nY, z.", "don't we're 's 'S",
        "tab\tand   wide　 space", "été ́x", "a|b | c |", "\0 a \0b", "12 3,4 5.6. ,. .", "<|endoftext|> x <|endoftext|>", "ΣΟΣ Σ.", "\U0001f600 \U0001f468‍\U0001f469",
        "a\x1cb \x85 c", "long " * 3000,
    ])


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(alphabet=st.sampled_from("abEéß1., \n\t'|- ́中"), max_size=25), min_size=1, max_size=6))
def test_any_text(name, texts):
    check(name, texts)


def test_no_texts():
    ids, starts = ENCODERS[FILES[0]].encode(pa.array([], pa.string()))
    assert len(ids) == 0 and starts.tolist() == [0]


def test_slices_hold_every_row_once():
    texts = pa.array(["a" * n for n in (5, 5, 30, 1, 1)] + [None])
    found = text_slices(texts, 10)
    assert found == [(0, 2), (2, 3), (3, 6)]
    assert np.concatenate([np.arange(*x) for x in found]).tolist() == list(range(6))


def test_words_around_line_breaks_are_learned_once():
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), 7)
    words = [f"{a}{b}" for a in "abcdef" for b in "vwxyz"]
    texts = [f"so {a}.\n{b}\n\n{a}" for a in words for b in words]
    ids, starts = encoder.encode(pa.array(texts))
    for i in range(0, len(texts), 97):
        assert ids[starts[i] : starts[i + 1]].tolist() == [*encoder.tokenizer.encode(texts[i], add_special_tokens=False).ids, 7]
    assert len(encoder.known) < 3 * len(words)


@pytest.mark.parametrize("name", FILES)
def test_line_breaks_next_to_other_white_space(name):
    check(name, ["a\nb", "a\nb\nc.\n", "\na", "\n\na", "a\n\n", "a\n\n\nb", "a\n\tb", "a\t\nb", "a \nb", "a\n b", "a\r\nb c\r\n", "a\x85\nb", "a\n b", "a\n\n.b", "x\n's y\n't", "a\n"])
