"""Day totals and unreadable stored maps."""

import pytest
from pyspark.errors import AnalysisException
from timeclock.sources.tables import Tables


def test_an_unreadable_identity_map_is_an_error_and_a_missing_one_is_empty(spark, tmp_path):
    assert Tables(spark, str(tmp_path))["identity_map"].count() == 0
    spark.range(3).write.parquet(str(tmp_path / "identity_map.parquet"))
    with pytest.raises(AnalysisException):
        Tables(spark, str(tmp_path))["identity_map"].count()
