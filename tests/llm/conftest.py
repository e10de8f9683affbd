import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, part int"


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text), with extra columns whose names jobs also use."""

    def build(*rows):
        full = [(i, text, "en", "web", None, "big", 3) for i, text in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
