import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def texts():
    """Odd texts, invented for the tests."""
    return [
        None,
        "",
        " \n\t ",
        "a",
        "It's a test, isn't it?  Two  spaces\n\nand lines 12345.",
        "ÉTÉ déjà vu — naïve Straße Ωμέγα ΟΔΟΣ İstanbul 漢字かな交じり文 🙂🙂",
        "<|endoftext|> is text",
        "x" * 5000,
        "word " * 4000,
        "\x00\x1c\x85  é",
        "the cat sat on the mat and the dog ate the bone " * 3,
        "the cat sat on the mat and the dog ate the bone " * 3,
    ]
