"""Check in every test that the corpus operators can run on executors without the package."""

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def only_the_subpackage_travels(monkeypatch):
    """Fail if pickled task code references a library module that an executor would have to import."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def checked_reducer(pickler, value):
        module = getattr(value, "__module__", None) or ""
        assert module.startswith("scrollgauge.llm") or not module.startswith(
            "scrollgauge"
        ), value
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", checked_reducer)
