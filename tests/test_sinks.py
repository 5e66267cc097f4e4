"""Tests that overwriting a table never deletes the job's own input."""

import pytest

from patronage.errors import InvalidSettingsError
from patronage.sources.tables import FILE_FORMATS, write_table


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_rejects_overwriting_source_table(spark, tmp_path, file_format):
    output_dir = str(tmp_path / "with space")
    source_df = write_table(spark.range(5), output_dir, "numbers", file_format)
    with pytest.raises(InvalidSettingsError, match="both input and output"):
        write_table(source_df.filter("id > 1"), output_dir, "numbers", file_format)
    assert source_df.count() == 5


def test_allows_overwrite_when_source_path_shares_prefix(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "numbers")
    source_df = write_table(spark.range(3), str(tmp_path), "numbers.parquet.old")
    assert write_table(source_df, str(tmp_path), "numbers").count() == 3
