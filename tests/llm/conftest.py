import os
from pathlib import Path

import pytest

from sentinelle.llm.storage import prepare


@pytest.fixture(scope="session", autouse=True)
def prepared(spark):
    prepare(spark)


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: ``prose(seed, n)`` gives n words."""
    import random

    parts = ["an", "ter", "lo", "mi", "sen", "ra", "vu", "kel", "do", "pri"]

    def make(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n))

    return make
