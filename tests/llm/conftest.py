import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(data_dir) -> list[str]:
    """Words of the smallest document table, to build texts from."""
    import pyarrow.parquet as pq

    texts = pq.read_table(f"{data_dir}/sf0.001/documents.parquet")["text"].to_pylist()
    return [word for text in texts for word in (text or "").split()]
