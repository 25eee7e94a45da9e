from tests.conftest import data_root, spark  # the shared fixtures

__all__ = ["data_root", "spark"]
