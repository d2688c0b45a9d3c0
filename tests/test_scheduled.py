import json
from contextlib import suppress
from pathlib import Path

import pytest

from shelfwork.checkins.jobs import audit_log, request_outbox
from shelfwork.cli import main
from shelfwork.delivery.outbox import alert_outbox, delivery_outbox
from shelfwork.expiry.notices import notice_outbox
from shelfwork.holdings.jobs import export_marc
from shelfwork.holdings.profiles import LibraryProfile
from shelfwork.scheduled.drills import (
    SimulatedOutageError,
    RunWithOutage,
    outbox_dispatch,
    scheduled_report_deliveries,
)
from shelfwork.scheduled.runner import run_jobs, run_log_table
from shelfwork.scheduled.settings import Settings
from shelfwork.sinks.versions import VersionedFolder
from shelfwork.sources.tables import SourceError
from tests.building import build_in_transit_loan_tables, note, utc
from tests.comparing import collect_sorted

CORRECTION_JOBS = ["checkin_correction_run"]
EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "settings.example.toml"


@pytest.fixture
def run(make_run):
    return make_run(**build_in_transit_loan_tables({1: "b1"}, note(1, "09:00AM")))


def command(run, name: str, *extra_args: str) -> int:
    path_args = ["--input", run.tables.data_dir, "--output", run.out_dir]
    return main([name, *path_args, "--run-time", run.clock.run_id, *extra_args])


def test_failed_job_alerts_and_retry_is_idempotent(run):
    failing_run = RunWithOutage(
        run.tables, run.clock, run.out_dir, request_outbox(run).root
    )
    with pytest.raises(SimulatedOutageError):
        run_jobs(failing_run, CORRECTION_JOBS)
    assert audit_log(run).exists() and not request_outbox(run).exists()

    for _ in range(2):
        summary_df = run_jobs(run, CORRECTION_JOBS)
    assert collect_sorted(summary_df, "status", "row_count", "times_published") == [
        ("done", 1, 1)
    ]
    assert collect_sorted(run_log_table(run).read(), "status") == [
        ("done",),
        ("failed",),
    ]
    alerts_df = alert_outbox(run).read()
    assert collect_sorted(alerts_df, "subject") == [
        ("correct checkin errors script error",)
    ]
    assert audit_log(run).read().count() == request_outbox(run).read().count() == 1


def test_invalid_input_schema_fails_before_any_job_runs(run):
    invalid_run = run.reading(
        patron_record=run.tables["patron_record"].drop("fullnames")
    )
    with pytest.raises(SourceError, match="patron_record.fullnames is missing"):
        run_jobs(invalid_run, [*CORRECTION_JOBS, "expiry_notice_outbox"])
    assert [folder.name for folder in Path(run.out_dir).iterdir()] == ["alerts"]


def test_retries_publish_exactly_once_when_each_output_fails_once(run, monkeypatch):
    original_publish = VersionedFolder.publish
    failed_outputs = set()

    def fail_first_attempt(output, label="", **kwargs):
        name = Path(output.root.uri).name
        if (
            label
            and name != "alerts"
            and (output.root.uri, label) not in failed_outputs
        ):
            failed_outputs.add((output.root.uri, label))
            raise SimulatedOutageError(name)
        return original_publish(output, label, **kwargs)

    monkeypatch.setattr(VersionedFolder, "publish", fail_first_attempt)
    summary_df = None
    while summary_df is None:
        with suppress(SimulatedOutageError):
            summary_df = run_jobs(run)
    names = [Path(folder).name for folder, _ in failed_outputs]
    assert names.count("runs") == 5 and {"report", "csv", "deliveries", "marc"} <= set(
        names
    )
    assert collect_sorted(summary_df, "status", "times_published") == [("done", 1)] * 5
    assert (
        delivery_outbox(run).read().count() == request_outbox(run).read().count() == 1
    )


def test_invalid_library_regex_fails_before_any_job_runs(run):
    with pytest.raises(ValueError, match="no regular expression"):
        run_jobs(run, settings=Settings(libraries=(LibraryProfile("blm", "^(bl", 5),)))
    assert [folder.name for folder in Path(run.out_dir).iterdir()] == ["alerts"]


def test_each_subscription_has_its_own_recipients_and_message(spark, small_sample):
    deliveries_df = scheduled_report_deliveries(spark, small_sample)
    assert collect_sorted(
        deliveries_df, "subscription", "report", "location_code", "subject"
    ) == [
        ("adfic", "new_items", "adfic", "Weekly New Report"),
        ("all", "new_items", "all", "Weekly New Report"),
        ("jfic", "new_items", "jfic", "Weekly New Report"),
        ("network", "new_items", None, "Weekly New Report"),
        ("selectors", "trending", None, "Weekly trending titles"),
    ]
    assert len(set(collect_sorted(deliveries_df, "attachment"))) == 5
    for row in deliveries_df.collect():
        assert row.recipients == f"{row.subscription}@example.org, desk@example.org"
        assert (
            row.body
            == f"Hello {row.subscription},\nyour report is attached (100% automated)."
        )
        assert Path(row.attachment).is_file() and (row.row_count > 0) == (
            row.subscription != "all"
        )


def test_rejects_unknown_job(run):
    with pytest.raises(ValueError, match="cannot run"):
        run_jobs(run, ["new_items"])


def test_example_settings_match_defaults():
    assert Settings.from_file(str(EXAMPLE_SETTINGS_PATH)) == Settings()


@pytest.mark.parametrize(
    "text",
    [
        "colour = 1",
        "[trending]\nlength = 0",
        "[expiry]\ndays = 3",
        "[[libraries]]\ncode = 'x'",
        "locations = 'adfic'",
        "[[subscriptions]]\nreport = 'trending'\naddresses = ''",
        "[[subscriptions]]\nreport = 'trending'\naddresses = 'a@example.org'\n" * 2,
        "[new_items]\nlookback_days = '3'",
    ],
)
def test_cli_rejects_invalid_settings_before_running(run, tmp_path, text):
    (tmp_path / "bad.toml").write_text(text)
    with pytest.raises(SystemExit, match="2"):
        command(run, "run", "--settings", str(tmp_path / "bad.toml"))
    assert not Path(run.out_dir).exists()


def test_cli_runs_jobs_with_settings(run, tmp_path):
    settings_path = tmp_path / "slow.toml"
    settings_path.write_text("settle_seconds = 86400")
    assert (
        command(
            run, "run", "--jobs", *CORRECTION_JOBS, "--settings", str(settings_path)
        )
        == 0
    )
    assert collect_sorted(run_log_table(run).read(), "job", "row_count") == [
        (*CORRECTION_JOBS, 0)
    ]


def test_cli_exits_nonzero_on_failure(run, tmp_path):
    assert command(run, "run", "--input", str(tmp_path / "nowhere")) == 1
    assert "table checkout is missing" in alert_outbox(run).read().first().body


def test_cli_runs_sql_report(run, capsys):
    assert (
        command(run, "report", "statuses_at_location", "--parameter", "location=blma")
        == 0
    )
    assert collect_sorted(run.spark.read.parquet(capsys.readouterr().out.strip())) == [
        ("t", 1, 1)
    ]


def test_cli_runs_predefined_query_at_given_run_time(run, capsys):
    assert command(run, "query", "loan_ages", "--run-time", "2024-01-30T08:00:30Z") == 0
    assert collect_sorted(run.spark.read.parquet(capsys.readouterr().out.strip())) == [
        (1, 30.0)
    ]


def test_cli_backfill_and_stream_write_to_same_outbox(make_run, tmp_path):
    patrons = [(day, utc(f"2024-02-{day}"), 1, [("A", "B")]) for day in (27, 28, 29)]
    run = make_run(
        patron_record=patrons,
        varfield=[(patron_id, "z", "a@example.org") for patron_id, *_ in patrons],
    )
    run.tables["patron_record"].write.parquet(str(tmp_path / "feeds" / "patron_record"))
    assert command(run, "stream", "notices", "--feeds", str(tmp_path / "feeds")) == 0
    assert command(run, "backfill", "notices", "--since", "2024-01-29") == 0
    outbox_df = notice_outbox(run).read()
    assert collect_sorted(outbox_df, "patron_id", "written_by") == [
        (28, "backfill"),
        (29, "stream"),
    ]


def test_cli_lists_superseded_snapshot(run, capsys):
    assert command(run, "snapshot") == command(run, "snapshot") == 0
    first_snapshot, _ = capsys.readouterr().out.split()
    assert main(["superseded", "--output", run.out_dir]) == 0
    assert capsys.readouterr().out.split() == [first_snapshot]


def test_cli_dispatch_fails_until_all_messages_are_sent(run, tmp_path):
    drop_dir = tmp_path / "drop"
    settings_path = tmp_path / "supplier.toml"
    args = ["dispatch", "--output", run.out_dir, "--run-time", run.clock.run_id]
    export_marc(run)
    for uri, exit_code in ((settings_path / "below a file", 1), (drop_dir, 0)):
        settings_path.write_text(f"[supplier]\nuri = '{uri}'")
        assert main([*args, "--settings", str(settings_path)]) == exit_code
    assert (drop_dir / "blm" / "blm_holdings2024-01-30.mrc").read_bytes() == b""


def test_cli_dispatch_requires_run_time(run):
    with pytest.raises(SystemExit, match="2"):
        main(["dispatch", "--output", run.out_dir])


def test_outbox_dispatch_writes_all_messages_to_pickup_folder(
    spark, small_sample, tmp_path
):
    outcomes_df = outbox_dispatch(spark, small_sample, out_dir=str(tmp_path))
    messages = [
        json.loads(path.read_text()) for path in tmp_path.glob("pickup/*/message.json")
    ]
    receipts = sorted(
        (message["message_id"], message["attempt"]) for message in messages
    )
    assert collect_sorted(outcomes_df, "message_id", "attempts") == receipts
    assert len(list(tmp_path.glob("pickup/*/*.csv"))) == 3
    assert collect_sorted(
        outcomes_df.select("channel", "status", "attempts").distinct()
    ) == [
        ("checkins", "sent", 1),
        ("holdings", "sent", 1),
        ("notices", "sent", 2),
        ("reports", "sent", 2),
    ]
