"""Settings for the scheduled jobs, loadable from a TOML file."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, is_dataclass
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from shelfwork.checkins.errors import SETTLE_SECONDS
from shelfwork.delivery.dispatch import DispatchRules
from shelfwork.delivery.messages import MAIL_CHANNELS
from shelfwork.delivery.outbox import STAFF_ADDRESSES, Subscription
from shelfwork.delivery.subscriptions import validate_subscriptions
from shelfwork.delivery.transports import (
    DropFolder,
    MailServer,
    PickupFolder,
    Transport,
    WebService,
)
from shelfwork.demand.trending import TrendingRules
from shelfwork.expiry.notices import NoticeTemplate
from shelfwork.expiry.patrons import ExpiryRules
from shelfwork.holdings.profiles import PROFILES, LibraryProfile
from shelfwork.new_items.jobs import LOCATIONS
from shelfwork.new_items.report import NewItemRules


@dataclass(frozen=True)
class Settings:
    """Configuration specific to a library network."""

    zone: str = "UTC"
    staff_addresses: str = STAFF_ADDRESSES
    alert_addresses: str = STAFF_ADDRESSES
    locations: tuple[str, ...] = LOCATIONS
    subscriptions: tuple[Subscription, ...] = ()
    settle_seconds: float = SETTLE_SECONDS
    new_items: NewItemRules = NewItemRules()
    trending: TrendingRules = TrendingRules()
    expiry: ExpiryRules = ExpiryRules()
    notice: NoticeTemplate = NoticeTemplate()
    libraries: tuple[LibraryProfile, ...] = PROFILES
    dispatch: DispatchRules = DispatchRules()
    mail: MailServer | None = None
    circulation: WebService | None = None
    supplier: DropFolder | None = None
    pickup: PickupFolder | None = None

    def __post_init__(self) -> None:
        if self.settle_seconds < 0:
            raise ValueError("settle_seconds cannot be negative")
        if not self.locations or not self.libraries:
            raise ValueError("locations and libraries cannot be empty")
        if len({library.code for library in self.libraries}) < len(self.libraries):
            raise ValueError("two libraries have the same code")
        validate_subscriptions(self.subscriptions)

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Load settings from a TOML file keyed by field name. Omitted fields use their defaults."""
        return _convert_setting(
            tomllib.loads(Path(path).read_text(encoding="utf-8")), cls, "settings"
        )

    def transports(self) -> dict[str, Transport]:
        """Return the transport for each channel, falling back to the pickup folder if set."""
        services = dict.fromkeys(MAIL_CHANNELS, self.mail)
        services |= {"checkins": self.circulation, "holdings": self.supplier}
        return {
            channel: service or self.pickup
            for channel, service in services.items()
            if service or self.pickup
        }


def _convert_setting(value: object, expected_type: type, key_path: str) -> object:
    """Convert a TOML value to its field's declared type, or raise ``ValueError`` if invalid."""
    if isinstance(expected_type, UnionType):
        expected_type = get_args(expected_type)[0]
    if is_dataclass(expected_type) and isinstance(value, dict):
        field_types = get_type_hints(expected_type)
        if unknown_keys := sorted(value.keys() - field_types.keys()):
            raise ValueError(f"{key_path} has no {', '.join(unknown_keys)}")
        fields = {
            key: _convert_setting(value[key], field_types[key], f"{key_path}.{key}")
            for key in value
        }
        try:
            return expected_type(**fields)
        except (TypeError, ValueError) as error:
            raise ValueError(f"{key_path}: {error}") from None
    if get_origin(expected_type) is tuple and isinstance(value, list):
        return tuple(
            _convert_setting(entry, get_args(expected_type)[0], key_path)
            for entry in value
        )
    if type(value) is expected_type or (type(value), expected_type) == (int, float):
        return value
    raise ValueError(f"{key_path} cannot be a value of type {type(value).__name__}")
