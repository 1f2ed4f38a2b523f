from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from custlens.llm.bpe import BytePairEncoding, load_encoding
from custlens.llm.tables import read_text_table


@pytest.fixture(scope="session")
def text_dir(small_dir: str) -> str:
    """Path to a 1,000-document dataset, large enough to measure accuracy on a holdout set."""
    return str(Path(small_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, text_dir: str) -> DataFrame:
    return read_text_table(spark, text_dir)


@pytest.fixture(scope="session")
def encoding() -> BytePairEncoding:
    return load_encoding()
