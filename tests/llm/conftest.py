"""Task serialization check applied to every text operator test."""

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    """Allow tasks to use only afterbell code pickled by value; executors may lack the package."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def check_and_reduce(pickler, value):
        package = str(getattr(value, "__module__", "")).split(".")[:2]
        assert (
            package[0] != "afterbell" or package[1] == "llm"
        ), f"{value} must be imported"
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", check_and_reduce)
