"""Transports that send messages to external services. Each task opens its own connection."""

from __future__ import annotations

import json
import smtplib
import ssl
import uuid
from base64 import b64encode
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field
from email.message import EmailMessage
from email.utils import formatdate, parseaddr
from typing import Protocol
from urllib import request
from urllib.error import HTTPError

from pyarrow import fs

from shelfwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TIMEOUT_SECONDS = 60
# HTTP statuses for expired credentials, a timeout and a rate limit.
_SESSION_ERROR_STATUSES = (401, 403, 408, 429)


@dataclass(frozen=True)
class Message:
    """An outbound email, HTTP request or file.

    ``address`` holds the email recipients, the request path or the file's destination library.
    ``message_id`` is stable across retries, so the receiving service can deduplicate on it.
    """

    message_id: str
    address: str
    method: str | None = None
    subject: str | None = None
    body_text: str | None = None
    body_html: str | None = None
    file_name: str | None = None
    content: bytes | None = None
    attempt: int = 1


Send = Callable[[Message], None]


class Transport(Protocol):
    """Interface for sending messages to an external service."""

    def connect(self) -> AbstractContextManager[Send]:
        """Open a connection and yield a function that sends a message or raises on failure."""


def is_refusal(error: Exception | None) -> bool:
    """Return whether the error rejects the message itself, unlike a connection or service error."""
    if isinstance(error, HTTPError):
        return (
            error.code in range(400, 500) and error.code not in _SESSION_ERROR_STATUSES
        )
    if isinstance(error, smtplib.SMTPRecipientsRefused):
        return all(code >= 500 for code, _ in error.recipients.values())
    if isinstance(error, smtplib.SMTPDataError):
        return error.smtp_code >= 500
    return isinstance(error, ValueError)


@dataclass(frozen=True)
class MailServer:
    """Sends email over SMTP with STARTTLS."""

    host: str
    sender: str
    port: int = 587
    user: str | None = None
    password: str = field(default="", repr=False)

    @contextmanager
    def connect(self) -> Iterator[Send]:
        """Open one SMTP session that is reused for all of a task's messages."""
        with smtplib.SMTP(self.host, self.port, timeout=_TIMEOUT_SECONDS) as session:
            session.starttls(context=ssl.create_default_context())
            if self.user:
                session.login(self.user, self.password)
            yield lambda message: session.send_message(self.compose(message))

    def compose(self, message: Message) -> EmailMessage:
        """Build an email with a text body and an optional HTML alternative and attachment."""
        domain = parseaddr(self.sender)[1].rpartition("@")[2]
        headers = {
            "Message-ID": f"<{message.message_id}@{domain}>",
            "Date": formatdate(usegmt=True),
            "From": self.sender,
            "To": message.address,
            "Subject": message.subject,
        }
        mail = EmailMessage()
        for name, value in headers.items():
            mail[name] = value
        mail.set_content(message.body_text)
        if message.body_html:
            mail.add_alternative(message.body_html, subtype="html")
        if message.file_name:
            mail.add_attachment(
                message.content,
                "application",
                "octet-stream",
                filename=message.file_name,
            )
        return mail


@dataclass(frozen=True)
class WebService:
    """Calls the circulation system's HTTP API, authenticating with OAuth client credentials."""

    base_url: str
    client_key: str = field(repr=False)
    client_secret: str = field(repr=False)
    token_path: str = "token"

    @contextmanager
    def connect(self) -> Iterator[Send]:
        """Fetch one access token for all of a task's requests. HTTP error statuses raise."""
        credentials = b64encode(
            f"{self.client_key}:{self.client_secret}".encode()
        ).decode()
        auth_headers = {"Authorization": f"Basic {credentials}"}
        token_response = self._call(
            "POST", self.token_path, auth_headers, b"grant_type=client_credentials"
        )
        bearer = f"Bearer {json.loads(token_response)['access_token']}"

        def send(message: Message) -> None:
            headers = {"Authorization": bearer, "Idempotency-Key": message.message_id}
            self._call(message.method, message.address, headers)

        yield send

    def _call(
        self, method: str, path: str, headers: dict, body: bytes | None = None
    ) -> bytes:
        req = request.Request(
            f"{self.base_url.rstrip('/')}/{path}", body, headers, method=method
        )
        with request.urlopen(req, timeout=_TIMEOUT_SECONDS) as response:
            return response.read()


@dataclass(frozen=True)
class DropFolder:
    """Writes files to a supplier's drop folder, with one subfolder per library."""

    uri: str

    @contextmanager
    def connect(self) -> Iterator[Send]:
        """Yield a function that writes each file under a temporary name, then renames it."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        yield lambda msg: _write_atomically(
            filesystem, f"{root}/{msg.address}", msg.file_name, msg.content
        )


@dataclass(frozen=True)
class PickupFolder:
    """Writes messages of any type for a relay to pick up, with one subfolder per message ID.

    ``message.json`` is written last, after any attachment. A retry overwrites the earlier attempt.
    """

    uri: str

    @contextmanager
    def connect(self) -> Iterator[Send]:
        """Yield a function that writes a message. It counts as sent once ``message.json`` exists."""
        filesystem, root = fs.FileSystem.from_uri(self.uri)

        def send(message: Message) -> None:
            folder = f"{root}/{message.message_id}"
            fields = asdict(message)
            if (content := fields.pop("content")) is not None:
                _write_atomically(filesystem, folder, message.file_name, content)
            _write_atomically(
                filesystem, folder, "message.json", json.dumps(fields).encode()
            )

        yield send


def _write_atomically(
    filesystem: fs.FileSystem, folder: str, name: str, content: bytes
) -> None:
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, f"{folder}/{name}")
