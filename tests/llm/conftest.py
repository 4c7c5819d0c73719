import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_benchmark_rows, make_document_rows, write_corpus


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(
        folder, documents=make_document_rows(), benchmark=make_benchmark_rows()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def typical_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["odd_folder", "typical_folder"])
def corpus_folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts_by_id(corpus_folder) -> dict[int, str]:
    """Map each `doc_id` in `corpus_folder` to its text, replacing nulls with empty strings."""
    table = pq.read_table(f"{corpus_folder}/documents.parquet")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}
