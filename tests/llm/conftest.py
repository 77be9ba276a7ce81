import pytest
import tiktoken

from martwright.llm.bpe import SPLIT_PATTERN
from martwright.llm.tokenization import load_vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="session")
def merging_encoder(vocabulary):
    """Return an independent reference encoder that uses standard BPE merges."""
    return tiktoken.Encoding(
        "merging",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
