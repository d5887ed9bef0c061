import tempfile

import pytest

from ratebook.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests run without a cluster, so they name their own checkpoint folder.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="ratebook-tests",
        shuffle_partitions=8,
        checkpoint_dir=folder,
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
