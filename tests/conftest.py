import pytest

from ledgerlens.session import build_local_session


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("ledgerlens-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
