import pytest
from tokenizers import Tokenizer

from stationcast.llm.queries import resolve_tokenizer_path
from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path())
