import pytest

from tests.llm.support import make_edge_case_rows, write_corpus


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, tmp_path) -> str:
    """Return a corpus directory: sample data, edge cases with clashing column names, or empty."""
    if request.param == "sample":
        return request.getfixturevalue("tables")
    return write_corpus(
        tmp_path, make_edge_case_rows() if request.param == "odd" else []
    )
