"""Fixtures for the corpus operators."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class LibraryBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith(
            "linkcast"
        ), f"a task would have to import {module}.{name}"
        is_broadcast = module.endswith("broadcast")
        return int if is_broadcast else super().find_class(module, name)


@pytest.fixture(autouse=True)
def executors_without_library(monkeypatch):
    """Assert that every function sent to executors can be unpickled without linkcast installed."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, command):
        payload = original_dumps(serializer, command)
        LibraryBlockingUnpickler(io.BytesIO(payload)).load()
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
