import pytest

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tests.support import local_session

    return local_session(tmp_path_factory.mktemp("scratch"))
