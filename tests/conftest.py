"""A shared local SparkSession and fixtures for per-test overrides."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.odd_shop import write_dataset
from tests.support import data_dir
from tillhouse.operators.ordered import HOT_KEY_ROWS_CONF
from tillhouse.session import create_session
from tillhouse.sources.folders import Folder, Location
from tillhouse.sources.layers import Store


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session that retries failed tasks like a cluster and runs far from UTC to expose time zone bugs."""
    settings = {
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["large", "odd", "empty"])
def shop(request: pytest.FixtureRequest, odd_shop: str, tmp_path: Path) -> str:
    """Return the directory of each test dataset: large (for measuring accuracy), edge-case and empty."""
    if request.param == "empty":
        return write_dataset(tmp_path, empty=True)
    return data_dir("sf0.1") if request.param == "large" else odd_shop


@pytest.fixture
def store(tmp_path: Path) -> Store:
    return Store.under(tmp_path)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["whole keys", "split keys"])
def either_route(
    request: pytest.FixtureRequest, setting: Callable[[str, object], None]
) -> None:
    """Run a test twice: with the default hot-key threshold, then with a threshold of only a few rows."""
    if request.param == "split keys":
        setting(HOT_KEY_ROWS_CONF, 4)


@pytest.fixture
def outage(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[Location], AbstractContextManager]:
    """Return a context manager factory that lets tables under a folder write data files but fails their commits."""
    create_text = Folder.create_text

    @contextmanager
    def simulate_outage(folder: Location) -> Iterator[None]:
        def failing_create_text(self: Folder, name: str, text: str) -> None:
            if self.path.startswith(f"{folder}/"):
                raise OSError(f"outage of {folder}")
            create_text(self, name, text)

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", failing_create_text)
            yield

    return simulate_outage


@pytest.fixture
def shuffles_of(
    monkeypatch: pytest.MonkeyPatch,
) -> Callable[[Callable[[], object]], list[tuple[int, list[str]]]]:
    """Return a function that runs an action and reports the row count and columns of each shuffle in its writes."""

    def iter_shuffles(plan: Any) -> Iterator[tuple[int, list[str]]]:
        node_name = plan.nodeName()
        if node_name == "Exchange":
            yield plan.metrics().apply("shuffleRecordsWritten").value(), list(
                plan.schema().fieldNames()
            )
        elif node_name == "AdaptiveSparkPlan":
            yield from iter_shuffles(plan.executedPlan())
        elif node_name.endswith("QueryStage"):
            yield from iter_shuffles(plan.plan())
        for child_index in range(plan.children().size()):
            yield from iter_shuffles(plan.children().apply(child_index))

    def capture_shuffles(action: Callable[[], object]) -> list[tuple[int, list[str]]]:
        shuffles = []

        def instrument_write(write: Callable[..., None]) -> Callable[..., None]:
            def wrapper(writer: DataFrameWriter, *args: Any, **kwargs: Any) -> None:
                plan = writer._df._jdf.queryExecution().executedPlan()
                plan.execute().count()
                shuffles.extend(iter_shuffles(plan))
                write(writer, *args, **kwargs)

            return wrapper

        with monkeypatch.context() as patch:
            for file_format in ("csv", "parquet"):
                patch.setattr(
                    DataFrameWriter,
                    file_format,
                    instrument_write(getattr(DataFrameWriter, file_format)),
                )
            action()
        return shuffles

    return capture_shuffles
