from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from cellcohort import create_session
from cellcohort.plans.cohorts_sql import STUDY_CTES
from tests.studies import make_edge_case_study, make_simulated_study
from tests.support import query, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many tiny queries, which don't benefit from compilation or large buffers.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.wholeStage": "false",
            "spark.sql.codegen.factoryMode": "NO_CODEGEN",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Force multiple partitions and shuffle joins so small inputs execute like large ones."""
    settings(
        {
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_study())


@pytest.fixture(scope="session")
def simulated(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("simulated"), make_simulated_study())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def simulated_shares(simulated) -> pd.DataFrame:
    """Return the simulated study's ``compared`` frequencies for brute-force reference checks."""
    return query(f"WITH {STUDY_CTES} FROM compared ORDER BY ALL", simulated).to_pandas()
