"""Queue renewal notices from a stream of patron records."""

from pyspark.sql import DataFrame

from shelfwork.expiry.notices import NoticeTemplate, queue_notices
from shelfwork.expiry.patrons import ExpiryRules
from shelfwork.plans.narrowing import prune_tables_if_broadcastable
from shelfwork.run import Run
from shelfwork.streaming.feeds import foreach_batch_writer, run_available_now


def stream_expiry_notices(
    run: Run,
    patrons_df: DataFrame,
    rules: ExpiryRules = ExpiryRules(),
    template: NoticeTemplate = NoticeTemplate(),
) -> None:
    """Queue a notice for each incoming patron who is due for renewal.

    The outbox is shared with the daily job and deduplicates on patron and expiry date, so
    restarts, redelivered input and daily runs do not create duplicate notices.
    """

    def queue_batch(batch_df: DataFrame, _: str) -> None:
        varfield_df = prune_tables_if_broadcastable(
            run.tables, batch_df.select("id"), "varfield"
        )["varfield"]
        batch_run = run.reading(
            patron_record=batch_df.dropDuplicates(["id"]), varfield=varfield_df
        )
        queue_notices(batch_run, rules, template, written_by="stream")

    is_due = rules.is_eligible() & rules.window(run.clock).covers("expiration_date_gmt")
    run_available_now(
        run, "expiry", foreach_batch_writer(patrons_df.filter(is_due), queue_batch)
    )
