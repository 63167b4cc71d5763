import json
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.cli import build_parser, main
from quayside.cli.reports import LIVE_REPORTS
from quayside.functions.messages import JobEnv
from quayside.schemas import EVENTS, LEDGER, LISTING, REGISTRY, RUNS
from quayside.sources.feeds import Feed
from quayside.sources.state import StateStore
from quayside.sources.text_files import set_modification_times
from tests.support import at, event, frame, land, notice_body, table, values, version

FEED = Feed("v__t", "v/T", {"id": "int", "text": "string"})


class ServiceHarness:
    """Runs the CLI against initialized state and a bucket with one valid and one malformed file."""

    def __init__(self, spark, folder, capsys):
        self.spark = spark
        self.folder = folder
        self.capsys = capsys
        self.env = JobEnv(f"lake_{uuid.uuid4().hex}", "landing-test")
        files = {"v/T/L1.csv": "id,text\n1,a\n", "v/T/bad.csv": "id,text\nx,b\n"}
        root = land(folder / "root", files)
        set_modification_times(
            frame(spark, LISTING, [version(key, at(10)) for key in files]), root
        )
        inputs = {
            "events": frame(
                spark, EVENTS, [event(seq, key) for seq, key in enumerate(files)]
            ),
            "registry": frame(spark, REGISTRY, [table(1, "v/T")]),
            "catalog": FEED.catalog(spark).union(FEED.changes().catalog(spark)),
        }
        for name, df in inputs.items():
            df.coalesce(1).write.parquet(str(folder / name))
        self("init", "registry", "catalog")

    def __call__(self, command, *folders, extra=()):
        """Run a command with a path option per name in ``folders``; return exit code and output."""
        options = [f"--{name}={self.folder / name}" for name in ("state", *folders)]
        exit_code = main([command, *options, *extra])
        stdout = self.capsys.readouterr().out
        return exit_code, json.loads(stdout) if stdout.startswith("{") else stdout

    @property
    def where(self):
        return [f"--bucket={self.env.bucket}", f"--database={self.env.database}"]

    def state(self):
        return StateStore(self.spark, str(self.folder / "state"))

    def published(self):
        return values(self.spark.table(f"{self.env.database}.{FEED.published_name}"))


@pytest.fixture
def service(spark, tmp_path, capsys):
    return ServiceHarness(spark, tmp_path, capsys)


def test_pipeline_steps_run_individually(service):
    version_before = service.state().version
    assert "insert" in service("preview", "events", "root")[1]
    assert service.state().version == version_before

    assert service("register", "events", "root") == (0, {"registered": 2})
    assert service("backfill", "root") == (0, {})
    assert service("request-by-prefix", "requests") == (0, {"v/T": 2})
    assert service("dispatch", extra=[*service.where, "--byte-limit=1"]) == (
        0,
        {"ingesting": 2},
    )

    first_envelope = json.loads(
        values(service.state().read(RUNS), "run_id", "envelope")[0][1]
    )
    ingest_args = ["--env", first_envelope["env"], "--input", first_envelope["input"]]
    assert service("ingest", "root", extra=ingest_args) == (0, {"ingested": 1})
    expected_counts = {"ingested": 1, "ingesting_error": 1}
    assert service("finish", "root", extra=service.where) == (1, expected_counts)
    assert service.published() == [(1, "a", "20240201100000", "L1.csv")]
    for _ in range(2):
        assert service("tidy", extra=["--now=2999-01-01"]) == (
            0,
            {"ingested": 1, "ready": 1},
        )


@pytest.mark.parametrize("command", [["run"], ["watch", "checkpoint"]])
def test_pipeline_runs_end_to_end(service, command):
    service(*command, "events", "root", extra=service.where)
    assert service.published() == [(1, "a", "20240201100000", "L1.csv")]
    assert values(service.state().read(LEDGER), "status") == [
        "ingested",
        "ingesting_error",
    ]


def test_registers_raw_notifications_and_object_keys(service):
    (service.folder / "notices").mkdir()
    (service.folder / "notices/_1.json").write_text(
        f"\n{notice_body('incoming/v/T/L1.csv')}\n"
    )
    assert service("register", "root", "notices") == (
        0,
        {"invalid_event": 1, "registered": 1},
    )
    duplicate_args = ["--notice", notice_body("incoming/v/T/L1.csv")]
    assert service("register", "root", extra=duplicate_args) == (0, {"duplicate": 1})
    object_key_args = ["--object-key=incoming/v/T/bad.csv"]
    assert service("register", "root", extra=object_key_args) == (0, {"registered": 1})


def test_recent_file_waits_for_snapshot_marker_and_is_ingested_without_new_notification(
    service,
):
    (service.folder / "notices").mkdir()
    root = land(service.folder / "root", {"v/T/early.csv": "id,text\n2,b\n"})
    set_modification_times(
        frame(service.spark, LISTING, [version("v/T/early.csv", at(10))]), root
    )

    def watch_and_get_statuses(second, filename=None):
        if filename:
            (service.folder / "notices" / filename).write_text(
                notice_body(f"incoming/v/T/{filename}")
            )
        now_arg = f"--now={at(10, 0, second)}"
        service(
            "watch", "checkpoint", "notices", "root", extra=[*service.where, now_arg]
        )
        return values(service.state().read(LEDGER), "status")

    assert watch_and_get_statuses(1, "early.csv") == ["ready"]
    assert watch_and_get_statuses(34, "L1.csv") == ["ready", "ready"]
    assert watch_and_get_statuses(35) == ["ingested", "ingested"]
    assert [row[2] for row in service.published()] == ["20240201100000"] * 2


def test_drain_is_dry_run_by_default(service):
    assert service("drain", "events", "checkpoint") == (0, {"queued": 2})
    assert (
        not service.state().has(LEDGER) and not (service.folder / "checkpoint").exists()
    )
    for _ in range(2):
        assert service("drain", "events", "checkpoint", extra=["--run"]) == (
            0,
            {"queued": 2},
        )
    assert values(service.state().read(LEDGER), "id", "status") == [
        (1, "ready"),
        (2, "ready"),
    ]

    service("dispatch", "root", extra=[*service.where, "--byte-limit=12"])
    assert values(service.state().read(LEDGER), "s3_size") == [12, 12]
    assert service.state().read(RUNS).count() == 2


def test_table_lifecycle_from_creation_to_retirement(spark, service):
    table_args = ["--table=shop"]
    key_args = ["--key=code"]
    database_args = [f"--database={service.env.database}"]

    def land_and_ingest(hour, files):
        root = land(service.folder / "root", files)
        versions = [version(name, at(hour)) for name in files]
        set_modification_times(frame(spark, LISTING, versions), root)
        service("backfill", "root", extra=["--advance-snapshots"])
        service("dispatch", extra=service.where)
        service("finish", "root", extra=service.where)

    def replicate_table():
        output_path = str(service.folder / uuid.uuid4().hex)
        service(
            "replicate", "root", extra=[*table_args, *key_args, "--output", output_path]
        )
        return values(spark.read.parquet(output_path), "code", "name")

    def read_published_table(name):
        spark.catalog.refreshTable(f"{service.env.database}.published__{name}")
        return spark.table(f"{service.env.database}.published__{name}")

    add_args = [
        *table_args,
        "--prefix=s/SHOP",
        "--marker=L1",
        "--columns",
        "code:int",
        "name",
    ]
    assert service("add-table", extra=[*add_args, f"--now={at(0)}"]) == (0, {"id": 2})
    with pytest.raises(ValueError, match="already has"):
        service("add-table", extra=add_args)

    land_and_ingest(
        10,
        {
            "s/SHOP/L1": "code,name\n1,a\n2,b\n",
            "s/SHOP__cdc/c": "h\n1,D,,1,a\n2,I,,3,c\n",
        },
    )
    assert replicate_table() == [(2, "b"), (3, "c")]
    service("compact", "root", extra=[*table_args, *database_args])
    assert values(read_published_table("shop__cdc__compact"), "code", "copies") == [
        (1, 1),
        (3, 1),
    ]

    land_and_ingest(12, {"s/SHOP/L1": "code,name\n4,d\n"})
    assert replicate_table() == [(4, "d")]
    exit_code, output = service(
        "expire", "root", extra=[*table_args, *database_args, "--keep=1"]
    )
    assert (exit_code, output["expired"], len(output["removable"])) == (0, 2, 2)

    land(service.folder / "root", {"s/SHOP/L2": "name,code,tag\ne,5,new\n"})
    service("evolve", "root", extra=database_args)
    assert values(read_published_table("shop"), "code", "tag") == [
        (4, None),
        (5, "new"),
    ]

    service("retire-table", extra=table_args)
    assert service("backfill", "root") == (0, {})
    with pytest.raises(LookupError, match="no live table"):
        replicate_table()


def test_all_live_reports_run_without_modifying_state(spark, service):
    service("run", "events", "root", extra=service.where)
    version_before = service.state().version
    folder = service.folder
    args = {
        "state": folder / "state",
        "root": folder / "root",
        "table": FEED.name,
        "key": "id",
    }

    def run_report(report):
        options = [f"--{name}={args[name]}" for name in args if name in report.options]
        assert (
            main(["report", report.name, *options, f"--output={folder / report.name}"])
            == 0
        )
        return report.name, spark.read.parquet(str(folder / report.name))

    with ThreadPoolExecutor(5) as pool:
        results = dict(pool.map(run_report, LIVE_REPORTS))

    assert service.state().version == version_before
    assert values(results["backlog_by_table"], "ingested_loads", "error_loads") == [
        (1, 1)
    ]
    assert values(results["bad_lines"], "line_no", "line", "column_name") == [
        (2, "x,b", "id")
    ]
    assert values(results["state_as_of"], "id", "text") == [(1, "a")]
    assert values(results["reconcile_bucket_ledger"]) == []


def test_plan_command_writes_output(spark, data_dir, tmp_path):
    export_dir = str(data_dir / "sf0.001")
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "plan",
                "backlog_by_table",
                "--export",
                export_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() > 0


def test_help_describes_every_plan(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["plan", "--help"])
    assert "approx_hot_records" in capsys.readouterr().out
