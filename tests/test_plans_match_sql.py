"""Every plan with a DuckDB reference query returns exactly that query's columns and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyline.plans.registry import PLANS
from tests.comparing import assert_matches_sql, load_reference_sql

PLANS_WITH_SQL = [name for name in PLANS if load_reference_sql(name)]


@pytest.fixture(scope="class")
def comparisons(request, setting):
    """Run the class's selected comparisons concurrently, since each leaves most cores idle."""
    session, data_dir = setting

    def compare(name):
        assert_matches_sql(
            PLANS[name](session, data_dir), load_reference_sql(name), data_dir
        )

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    plan_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


class MatchesSql:
    @pytest.mark.parametrize("name", PLANS_WITH_SQL)
    def test_plan_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestSampleTables(MatchesSql):
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, spark, sample_data):
        return spark, str(sample_data / "sf0.001")


class TestMessyTablesTreatedAsHuge(MatchesSql):
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, splitting_spark, messy_shop):
        return splitting_spark, messy_shop


class TestEmptyTables(MatchesSql):
    @pytest.fixture(scope="class")
    @classmethod
    def setting(cls, spark, empty_shop):
        return spark, empty_shop
