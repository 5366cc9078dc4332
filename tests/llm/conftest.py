import pytest
from tokenizers import Tokenizer

from reelmill.llm import buckets, components, lookups, packing
from reelmill.llm.tokens import read_tokenizer
from reelmill.operators import skew


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that encodes a full text to reference token IDs using the ``tokenizers`` library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request, monkeypatch):
    """Run a test twice: with the defaults, and with salted joins, many blocks and multiple graph contraction rounds."""
    if request.param == "as_if_large":
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", -1)
        monkeypatch.setattr(skew, "_fits_one_task", lambda df: False)
        monkeypatch.setattr(skew, "HOT_ROWS", 5)
        monkeypatch.setattr(skew, "SALTS", 3)
        monkeypatch.setattr(buckets, "BLOCK_ITEMS", 12)
        monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
        monkeypatch.setattr(packing, "BLOCK_PIECES", 4)
