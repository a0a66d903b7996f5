import pickle

import pytest
from pyspark import SparkContext

from tests.llm.corpus import make_edge_case_documents, write_corpus
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["small_data", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def executors_lack_the_package(monkeypatch):
    """Assert that broadcasts contain no tablelab classes, which are pickled by reference and missing on executors."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        # Spark itself broadcasts large tasks as bytes, in which classes are already pickled by value.
        assert isinstance(value, bytes) or b"tablelab." not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_size(spark, request):
    """Run a test twice: with broadcast plans for small tables, and with shuffle plans for large ones."""
    with settings(spark, LARGE_DATA_CONF if request.param == "shuffled" else {}):
        yield
