"""Data directory fixtures for the corpus queries."""

import pytest

from tests.llm.support import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [
        {"doc_id": n, "quality": n % 2, "toxic": int(n % 5 == 0)} for n in range(110)
    ]
    labels += [
        labels[0],
        {"doc_id": 2, "quality": 1, "toxic": None},
        {"doc_id": None, "quality": 0, "toxic": 1},
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Provide the sample and empty corpora, and the edge-case corpus with large-cluster plans."""
    if request.param == "odd_corpus":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
