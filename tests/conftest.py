import os
from types import SimpleNamespace

import pytest

from tests import awkward
from tests.model.tables import Tables
from waybill import build_session
from waybill.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST and a half-hour offset to expose session time zone dependencies.
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_table_rows().items():
        awkward.write_table(data_dir, name, rows)
    return Tables(data_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        awkward.write_table(data_dir, name, [])
    return Tables(data_dir)


@pytest.fixture(scope="session")
def sample_tables():
    """Return the sample tables at scale factor TEST_SCALE, defaulting to the smallest."""
    scale = os.environ.get("TEST_SCALE", "sf0.001")
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(params=["awkward", "sample", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def workspace(tmp_path, monkeypatch):
    """Provide an isolated workspace with a helper to find a job's staged output by label."""

    def find_staging_dir(label):
        [path] = tmp_path.glob(f"waybill/{label}-*")
        return path

    monkeypatch.setattr(
        "waybill.plans.workspace.shared_folder", lambda _: str(tmp_path)
    )
    return SimpleNamespace(root=tmp_path, folder=find_staging_dir)
