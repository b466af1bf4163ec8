from __future__ import annotations

import pytest

from tests.support import make_session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()
