import base64
import os
from pathlib import Path

import pytest
import tiktoken

from framelake.llm.bpe import SPLIT_PATTERN, Tokenizer


@pytest.fixture(autouse=True)
def few_partitions(configured):
    with configured("spark.sql.shuffle.partitions", 3):
        yield


@pytest.fixture(scope="session")
def small_corpus(sample_library) -> str:
    return str(Path(sample_library).with_name("sf0.001"))


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of rank files")
    return Tokenizer()


@pytest.fixture(scope="session")
def merge_encode(tokenizer):
    """Return a reference encoder that uses tiktoken's standard merge-based BPE."""
    entries = map(bytes.split, tokenizer.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "merging", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
