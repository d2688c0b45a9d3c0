"""Schemas and constraints for the twelve source tables.

A *bib* is a title's catalogue record, an *item* a physical copy, an *order* a purchase, a *hold* a
reservation and a *patron* a cardholder. The tables are extracted sequentially from a live system,
so the only guarantees are the ``key`` (primary key) and ``filled`` (not null) constraints. Any
other value may be null or duplicated, and any foreign key may be orphaned.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's DDL, primary key (``key``) and other non-nullable columns (``filled``)."""

    ddl: str
    key: str | None = None
    filled: tuple[str, ...] = ()


SCHEMAS = {
    "record_metadata": TableSchema(
        "id BIGINT, record_type_code STRING, record_num BIGINT",
        key="id",
    ),
    "bib_record_property": TableSchema(
        "bib_record_id BIGINT, best_author STRING, best_title STRING, material_code STRING",
        key="bib_record_id",
    ),
    "item_record": TableSchema(
        "id BIGINT, location_code STRING, barcode STRING, record_creation_date_gmt TIMESTAMP, "
        "item_status_code STRING, checkout_statistic_group_code_num BIGINT",
        key="id",
    ),
    "bib_record_item_record_link": TableSchema(
        "bib_record_id BIGINT, item_record_id BIGINT",
        filled=("bib_record_id", "item_record_id"),
    ),
    "order_record": TableSchema(
        "id BIGINT, bib_record_id BIGINT, order_status_code STRING, accounting_unit_code_num INT",
        key="id",
    ),
    "hold_request": TableSchema(
        "id BIGINT, record_id BIGINT, placed_gmt TIMESTAMP, patron_record_id BIGINT, "
        "pickup_location_code STRING",
        key="id",
        filled=("record_id", "patron_record_id"),
    ),
    "checkout": TableSchema(
        "item_record_id BIGINT, checkout_gmt TIMESTAMP, patron_record_id BIGINT",
        key="item_record_id",
        filled=("patron_record_id",),
    ),
    "phrase_entry": TableSchema(
        "record_id BIGINT, index_tag STRING, varfield_type_code STRING, index_entry STRING",
        filled=("record_id",),
    ),
    "varfield": TableSchema(
        "record_id BIGINT, varfield_type_code STRING, field_content STRING",
        filled=("record_id",),
    ),
    "subfield": TableSchema(
        "record_id BIGINT, marc_tag STRING, tag STRING, content STRING",
        filled=("record_id",),
    ),
    "patron_record": TableSchema(
        "id BIGINT, expiration_date_gmt TIMESTAMP, ptype_code INT, "
        "fullnames ARRAY<STRUCT<first_name: STRING, last_name: STRING>>",
        key="id",
    ),
    "statistic_group": TableSchema(
        "code BIGINT, name STRING, logins ARRAY<STRING>",
        key="code",
    ),
}

# Configuration and history tables stored alongside the source tables. Only some jobs need them.
JOB_SCHEMAS = {
    "library_profile": TableSchema(
        "id BIGINT, library_code STRING, location_prefix STRING, accounting_unit_code_num INT, "
        "excluded_item_statuses ARRAY<STRING>, order_statuses ARRAY<STRING>, time_zone STRING",
        key="id",
    ),
    "holdings_sent": TableSchema(
        "library_id BIGINT, sent_gmt TIMESTAMP, record_id BIGINT, control_number STRING, "
        "isbns STRING",
        filled=("library_id", "sent_gmt", "record_id"),
    ),
    "checkin_error_log": TableSchema(
        "id BIGINT, run_gmt TIMESTAMP, barcode STRING, message STRING, username STRING, "
        "checkin_stat_group_code BIGINT",
        key="id",
    ),
}
ALL_SCHEMAS = SCHEMAS | JOB_SCHEMAS
