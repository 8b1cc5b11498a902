"""One session for the tests of this folder."""

import pytest


@pytest.fixture(scope="session")
def llm_spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    return (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
            .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
            .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared"))).getOrCreate())
