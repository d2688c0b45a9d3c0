from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from io import BytesIO
from itertools import count
from os import devnull
from pathlib import Path
from smtplib import SMTPRecipientsRefused, SMTPServerDisconnected
from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from shelfwork import Run
from shelfwork.checkins.jobs import correct_checkins
from shelfwork.clock import SAMPLE_CLOCK
from shelfwork.delivery.dispatch import DispatchRules, dispatch
from shelfwork.delivery.outbox import (
    Subscription,
    alert_on_failure,
    alert_outbox,
    queue_deliveries,
)
from shelfwork.delivery.queries import report_outbox
from shelfwork.delivery.subscriptions import fulfil_subscriptions
from shelfwork.delivery.transports import (
    DropFolder,
    MailServer,
    Message,
    WebService,
    is_refusal,
)
from shelfwork.demand.sql import TRENDING_TITLES_SQL
from shelfwork.expiry.notices import queue_notices
from shelfwork.holdings.jobs import export_marc
from shelfwork.holdings.profiles import STRICT_PROFILE
from shelfwork.new_items.jobs import (
    WORKBOOK_LAYOUT,
    export_locations,
    export_full_report,
)
from shelfwork.new_items.report import REPORT_SCHEMA
from shelfwork.new_items.sql import NEW_ITEMS_REPORT_SQL
from shelfwork.operators.frames import create_literal_df
from shelfwork.session import register_pickle_by_value
from tests.building import build_in_transit_loan_tables, note, utc
from tests.comparing import collect_sorted, run_sql

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class RecordingService:
    """Fake transport that appends a line to a log file for each accepted message."""

    log: Path = Path(devnull)
    refused_address: str | None = None
    reachable: bool = True
    session_limit: int = 1_000

    @contextmanager
    def connect(self):
        if not self.reachable:
            raise ConnectionError("the service is down")
        attempt_counter = count(1)

        def send(message: Message) -> None:
            if next(attempt_counter) > self.session_limit:
                raise ConnectionResetError("session closed")
            if message.address == self.refused_address:
                raise ValueError("mailbox full")
            with self.log.open("a") as log_file:
                log_file.write(
                    f"{message.address} {message.file_name} {message.content}\n"
                )

        yield send


def test_each_subscription_gets_files_and_a_delivery(spark, small_sample, tmp_path):
    locations = run_sql(NEW_ITEMS_REPORT_SQL, small_sample)["location_code"].to_pylist()
    trending_count = run_sql(TRENDING_TITLES_SQL, small_sample).num_rows
    outbox_df = report_outbox(spark, small_sample, out_dir=str(tmp_path))
    assert collect_sorted(
        outbox_df, "report", "report_key", "subject", "row_count"
    ) == [
        ("new_items", "adfic", "Weekly New Report", locations.count("adfic")),
        ("new_items", "all", "Weekly New Report", len(locations)),
        ("new_items", "jfic", "Weekly New Report", locations.count("jfic")),
        ("trending", "all", "Weekly trending titles", trending_count),
    ]
    for row in outbox_df.collect():
        assert row.recipients == f"staff@example.org, {row.report_key}@example.org"
        assert Path(row.attachment).is_file()
        assert Path(row.attachment).stem == f"{row.report}_{row.report_key}_2024-01-30"
        assert "automated" in row.body and "attached" in row.body


def test_report_queueing_and_dispatch_are_idempotent(make_run, tmp_path):
    run, log_path = make_run(), tmp_path / "sent"
    for _ in range(2):
        outbox_df = fulfil_subscriptions(
            run, [Subscription("trending", "a@example.org")]
        )
        dispatch(run, {"reports": RecordingService(log_path)})
    assert collect_sorted(outbox_df, "report", "row_count") == [("trending", 0)]
    header = b"rank,bib_number,title,author,holds_on_title\r\n"
    assert (
        log_path.read_text() == f"a@example.org trending_all_2024-01-30.csv {header}\n"
    )


@pytest.mark.parametrize(
    ("arguments", "problem"),
    [
        (("trending", "a@example.org", "adfic"), "no report 'trending' for 'adfic'"),
        (("overdue", "a@example.org"), "no report 'overdue'"),
        (("trending", " \n"), "no recipients"),
    ],
)
def test_invalid_subscription_is_rejected(arguments, problem):
    with pytest.raises(ValueError, match=problem):
        Subscription(*arguments)


def test_location_code_all_does_not_collide_with_full_report(make_run):
    run = make_run()
    report_df = create_literal_df(
        run.spark,
        [("b1a", location, *[None] * 8) for location in ("all", "x")],
        REPORT_SCHEMA,
    )
    queue_deliveries(
        run, export_full_report(run, report_df, WORKBOOK_LAYOUT, "a@example.org")
    )
    location_export = export_locations(
        run, report_df, WORKBOOK_LAYOUT, {"all": "a@example.org"}
    )
    outbox_df = queue_deliveries(run, location_export)
    assert collect_sorted(outbox_df, "location_code", "row_count") == [
        ("all", 1),
        (None, 2),
    ]
    assert (
        len(
            set(
                collect_sorted(
                    dispatch(run, {"reports": RecordingService()}), "message_id"
                )
            )
        )
        == 2
    )


@pytest.fixture
def run_with_notices(make_run):
    run = make_run(
        patron_record=[
            (patron_id, utc("2024-02-29"), 1, [("A", "B")]) for patron_id in (1, 2)
        ],
        varfield=[(1, "z", "a@example.org"), (2, "z", "b@example.org")],
    )
    queue_notices(run)
    return run


def test_all_messages_are_sent_after_ten_outages(run_with_notices):
    rules = DispatchRules(connections=1, max_refusals=1)
    for reachable in [False] * 10 + [True]:
        service = RecordingService(reachable=reachable)
        status_df = dispatch(run_with_notices, {"notices": service}, rules)
    assert collect_sorted(status_df, "status", "attempts") == [("sent", 11)] * 2


def test_each_message_is_sent_once_despite_connection_resets(make_run, tmp_path):
    log_path = tmp_path / "sent"
    run = make_run(
        patron_record=[
            (patron_id, utc("2024-02-29"), 1, [("A", "B")]) for patron_id in range(100)
        ],
        varfield=[
            (patron_id, "z", f"{patron_id}@example.org") for patron_id in range(100)
        ],
    )
    queue_notices(run)
    service = RecordingService(log_path, session_limit=10)
    status_df = dispatch(run, {"notices": service}, DispatchRules(connections=1))
    assert collect_sorted(status_df, "status") == [("sent",)] * 100
    assert (
        len(log_path.read_text().splitlines())
        == len(set(log_path.read_text().splitlines()))
        == 100
    )


def test_refused_message_is_not_retried_until_max_refusals_increases(run_with_notices):
    def dispatch_and_collect(
        service: RecordingService, max_refusals: int
    ) -> list[tuple]:
        rules = DispatchRules(connections=1, max_refusals=max_refusals)
        return collect_sorted(
            dispatch(run_with_notices, {"notices": service}, rules), "status"
        )

    for service in (
        RecordingService(refused_address="b@example.org"),
        RecordingService(),
    ):
        assert dispatch_and_collect(service, 1) == [("refused",), ("sent",)]
    assert dispatch_and_collect(RecordingService(), 2) == [("sent",)] * 2


def test_only_message_specific_errors_are_refusals():
    status_codes = (400, 401, 404, 429, 503)
    assert [
        code for code in status_codes if is_refusal(HTTPError("", code, "", {}, None))
    ] == [400, 404]
    assert [
        code
        for code in (450, 550)
        if is_refusal(SMTPRecipientsRefused({"a": (code, b"")}))
    ] == [550]
    assert not any(map(is_refusal, [None, SMTPServerDisconnected(), TimeoutError()]))


def test_only_failed_messages_are_retried(run_with_notices, tmp_path):
    log_path = tmp_path / "sent"

    def dispatch_and_collect(service) -> list[tuple]:
        status_df = dispatch(
            run_with_notices, {"notices": service}, DispatchRules(wave_size=2)
        )
        return collect_sorted(status_df, "attempts", "status", "last_error")

    assert [
        row[1] for row in dispatch_and_collect(RecordingService(reachable=False))
    ] == ["failed"] * 2
    assert dispatch_and_collect(RecordingService(log_path, "b@example.org")) == [
        (2, "failed", "ValueError: mailbox full"),
        (2, "sent", None),
    ]
    assert dispatch_and_collect(RecordingService(log_path)) == [
        (2, "sent", None),
        (3, "sent", None),
    ]
    assert [line.split()[0] for line in log_path.read_text().splitlines()] == [
        "a@example.org",
        "b@example.org",
    ]


def test_requests_are_sent_only_for_latest_run_with_matching_run_time(make_run):
    run = make_run(**build_in_transit_loan_tables({1: "b1"}, note(1, "09:00AM")))
    later_run = run.at(run.clock.shifted(timedelta(hours=1)))
    transports = {"checkins": RecordingService()}
    correct_checkins(run)
    assert collect_sorted(dispatch(later_run, transports), "status", "attempts") == [
        ("held", 0)
    ]
    correct_checkins(later_run)
    assert collect_sorted(dispatch(run, transports), "status") == [
        ("expired",),
        ("held",),
    ]
    assert collect_sorted(dispatch(later_run, transports), "status") == [
        ("expired",),
        ("sent",),
    ]


def test_older_holdings_file_is_sent_unless_superseded(make_run, tmp_path):
    run = make_run()
    next_day_run = run.at(run.clock.shifted(timedelta(days=1)))
    export_marc(run)
    export_marc(next_day_run, [STRICT_PROFILE])
    status_df = dispatch(next_day_run, {"holdings": DropFolder(str(tmp_path / "drop"))})
    assert collect_sorted(status_df, "message_id", "status") == [
        ("holdings-blm_holdings2024-01-30.mrc", "expired"),
        ("holdings-blm_holdings2024-01-31.mrc", "sent"),
        ("holdings-con_holdings2024-01-30.mrc", "sent"),
    ]


def test_holdings_files_are_delivered_unchanged(spark, small_sample, tmp_path):
    run = Run.over(spark, small_sample, SAMPLE_CLOCK, str(tmp_path / "out"))
    exported_paths = [Path(path) for path in export_marc(run).paths()]
    dispatch(run, {"holdings": DropFolder(str(tmp_path / "drop"))})
    delivered_files = {
        path.name: path.read_bytes() for path in (tmp_path / "drop").glob("*/*")
    }
    assert delivered_files == {path.name: path.read_bytes() for path in exported_paths}


def test_alert_on_failure_queues_alert_and_reraises(make_run):
    run = make_run()
    with pytest.raises(KeyError), alert_on_failure(
        run, "broke", "a@example.org\n b@example.org"
    ):
        raise KeyError("what went wrong")
    (alert,) = alert_outbox(run).read().collect()
    assert (alert.subject, alert.recipients) == (
        "broke",
        "a@example.org, b@example.org",
    )
    assert "what went wrong" in alert.body
    assert collect_sorted(dispatch(run, {"alerts": RecordingService()}), "status") == [
        ("sent",)
    ]


def test_mail_server_authenticates_over_tls_and_sends_all_mime_parts():
    # The credentials are fake, and no connection is opened.
    server = MailServer(
        "mail.example.org", "Library <lib@example.org>", 587, "user", "made-up"
    )
    message = Message(
        "m1", "a@example.org", None, "Hi", "text", "<p>html</p>", "r.csv", b"1\r\n"
    )
    with patch("smtplib.SMTP") as mock_smtp, server.connect() as send:
        send(message)
    calls = mock_smtp.return_value.__enter__.return_value.method_calls
    assert [name for name, _, _ in calls] == ["starttls", "login", "send_message"]
    (mail,) = calls[-1].args
    (attachment,) = mail.iter_attachments()
    assert (mail["To"], mail["Message-ID"]) == ("a@example.org", "<m1@example.org>")
    assert mail.get_body(["html"]).get_content() == "<p>html</p>\n"
    assert (attachment.get_filename(), attachment.get_content()) == ("r.csv", b"1\r\n")
    assert "made-up" not in repr(server)


def test_web_service_authenticates_before_sending():
    # The key, secret and token are fake, and no connection is opened.
    service = WebService("https://library.example.org/api/", "key", "made-up")
    responses = [BytesIO(b'{"access_token": "granted"}'), BytesIO()]
    with patch(
        "urllib.request.urlopen", side_effect=responses
    ) as mock_urlopen, service.connect() as send:
        send(Message("c1", "items/checkouts/1?username=a", "DELETE"))
    token_request, request = (call.args[0] for call in mock_urlopen.call_args_list)
    assert (token_request.method, token_request.full_url) == (
        "POST",
        "https://library.example.org/api/token",
    )
    assert request.method == "DELETE"
    assert (
        request.full_url
        == "https://library.example.org/api/items/checkouts/1?username=a"
    )
    assert request.headers == {
        "Authorization": "Bearer granted",
        "Idempotency-key": "c1",
    }
