import pytest

from hexloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from hexloom.llm.tokenizing import WordTokenizer, tokenizer_file


@pytest.fixture(scope="session")
def byte_tokenizer() -> WordTokenizer:
    return WordTokenizer(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> WordTokenizer:
    return WordTokenizer(tokenizer_file(WORD_TOKENIZER))
