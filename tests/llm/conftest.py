import os
from pathlib import Path
from random import Random

import pytest


@pytest.fixture
def draw():
    return Random(7)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])
