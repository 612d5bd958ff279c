"""Tests for the storage and cleanup of intermediate tables."""

import pytest

from barloom import storage
from barloom.llm.workspace import workspace


def test_tables_are_written_to_shared_dir_and_cleaned_up_on_failure(spark):
    shared_dir = storage.get_shared_dir(spark)
    initial_entries = storage.list_dir(spark, shared_dir)
    with pytest.raises(ZeroDivisionError), workspace(spark) as materialize:
        materialized_df = materialize(spark.range(5))
        assert all(
            shared_dir.removeprefix("file:") in path
            for path in materialized_df.inputFiles()
        )
        materialized_df.count() / 0
    assert storage.list_dir(spark, shared_dir) == initial_entries
