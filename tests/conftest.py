import os
import time
from pathlib import Path

import pytest

from candlewick.session import build_session
from candlewick.sources.lake import Lake
from tests.builders import EdgeCaseExportGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark collects timestamps in local time, while the reference SQL returns them in UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The inputs are tiny, so the optimising JIT compiler would only take CPU from the tests.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", spark_conf)


def _get_sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def data_dir():
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(spark, tmp_path_factory):
    return EdgeCaseExportGenerator(1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["data_dir", "odd_data_dir"])
def any_export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
