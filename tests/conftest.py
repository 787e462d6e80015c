import os

import pytest

from flowtally.operators.valuation import CurrentPricing
from flowtally.session import build_session
from flowtally.sources.inputs import Inputs
from flowtally.sources.schemas import INPUTS
from flowtally.sources.store import Store
from tests import worked_ledger
from tests.awkward_ledger import generate_edge_case_tables
from tests.support import LARGE_CLUSTER_CONFIG, NOW, write_input_files, settings


@pytest.fixture(scope="session", autouse=True)
def reporting_defaults():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("FLOWTALLY_NOW", NOW.isoformat())
        patch.setenv("FLOWTALLY_TOKEN", "QUILVA")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_cluster_plans(spark):
    with settings(spark, LARGE_CLUSTER_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_input_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty input tables, except for the required rates and asset metadata."""
    required_tables = {
        name: worked_ledger.TABLES[name] for name in ("rates", "asset_metadata")
    }
    return write_input_files(
        tmp_path_factory.mktemp("empty"),
        **(dict.fromkeys(INPUTS, ()) | required_tables)
    )


@pytest.fixture(scope="session")
def worked(spark, tmp_path_factory):
    return Inputs(
        spark,
        write_input_files(tmp_path_factory.mktemp("worked"), **worked_ledger.TABLES),
    )


@pytest.fixture(scope="session")
def pricing(worked):
    return CurrentPricing.read(worked)


@pytest.fixture
def make_inputs(spark, tmp_path):
    """Return a factory that builds `Inputs` from the worked example ledger, with table overrides."""

    def build_inputs(**overrides):
        return Inputs(
            spark,
            write_input_files(
                tmp_path / "inputs", **(worked_ledger.TABLES | overrides)
            ),
        )

    return build_inputs


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
