from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillstream.llm import tokens
from tillstream.llm.tokens import text_encoder, tokenizer_path

FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'LL",
    "J̌",
    "é",
    "ΟΔΟΣ",
    "İ",
    "\x1c",
    " ",
    "🚲",
    "the",
    " ",
    "...",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS)
    | st.characters(max_codepoint=255)
    | st.characters(codec="utf-8")
)


def read_tokenizer_json(name: str) -> str:
    return Path(tokenizer_path(name).removeprefix("file://")).read_text(
        encoding="utf-8"
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_on_arbitrary_text(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encode = text_encoder(read_tokenizer_json(name))
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_json(name))

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(TEXTS.map("".join))
    def assert_matches_reference(text):
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected

    assert_matches_reference()
    assert_matches_reference.hypothesis.inner_test(
        " ".join(f"a{chr(code)} {chr(code)}B{chr(code)}," for code in range(400))
    )


def test_invalid_utf8_is_decoded_as_replacement_characters():
    encode = text_encoder(read_tokenizer_json("word_bpe_49k.json"))
    # The corrupted bytes are synthetic test data.
    assert encode(b"caf\xc3 \xff") == encode("caf� �".encode())


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokenizer_path("any.json")
