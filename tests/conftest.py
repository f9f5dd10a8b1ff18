import json
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from tillsight import build_session
from tillsight.files import HadoopDirectory


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=UTC -Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.sql.warehouse.dir": str(scratch_dir),
        "spark.ui.showConsoleProgress": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        # A time zone with DST transitions at midnight exposes code that treats local times as instants.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spark_events(spark):
    """Return a function that reads the Spark events of a given type logged since the test started."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "[!.]*"
    )
    flush = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    flush()
    start_offset = log_path.stat().st_size

    def read_events(event_type):
        flush()
        with log_path.open("rb") as log_file:
            log_file.seek(start_offset)
            return [
                json.loads(line)
                for line in log_file
                if f'{event_type}"'.encode() in line[:120]
            ]

    return read_events


@pytest.fixture
def set_conf(spark):
    """Override session config values for the duration of one test."""
    original_conf = {}

    def override(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf):
    """Disable automatic broadcast joins and partition coalescing to get the query plans used for large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def failing_write():
    """Return a context manager that fails a job after a table's files are written but before they are committed."""
    create_text = HadoopDirectory.create_text

    @contextmanager
    def fail_commit(table_name):
        def create_text_or_fail(directory, name, text):
            if Path(directory.path).name == table_name:
                raise OSError("stopped by the test")
            create_text(directory, name, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(HadoopDirectory, "create_text", create_text_or_fail)
            yield

    return fail_commit


@pytest.fixture(scope="session")
def sample_shop():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
