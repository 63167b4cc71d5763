import pytest

from quayside.llm.tokens.files import read_tokenizer, get_vocabulary_path


@pytest.fixture(scope="session")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def byte_vocabulary():
    return read_tokenizer(get_vocabulary_path("byte_bpe_50k.json"))
