"""Registry of the library's queries, merge jobs, streaming jobs and stored tables."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from reachbook.analytics import queries as analytics
from reachbook.audits import queries as audits
from reachbook.identity import queries as identity
from reachbook.incremental import name_history, sms_status
from reachbook.incremental.report import REPORT, merge_into_report
from reachbook.ingest import loading
from reachbook.ingest import queries as ingest
from reachbook.models import queries as models
from reachbook.plans import queries as plans
from reachbook.plans import runs
from reachbook.privacy import erasure
from reachbook.privacy import queries as privacy
from reachbook.sources.tables import OUTREACH_TABLES
from reachbook.streaming import aggregates, followups, intake, sessions
from reachbook.streaming.report import start_combined_report


class Job(NamedTuple):
    """A job function and the names of its input tables, in argument order."""

    run: Callable
    tables: tuple[str, ...]


QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, ingest, audits, analytics, identity, models, privacy)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

MERGES = {
    "report": Job(merge_into_report, OUTREACH_TABLES),
    "sms_status": Job(sms_status.merge_sms_statuses, ("sms_messages",)),
    "name_history": Job(name_history.merge_name_history, ("import_rows",)),
    "exports": Job(loading.load_typed, ("export_files",)),
    "inputs": Job(erasure.store_outreach, OUTREACH_TABLES),
}

STREAMS = {
    "report": Job(start_combined_report, OUTREACH_TABLES),
    "exports": Job(intake.start_export_intake, ("export_files",)),
    "link_state": Job(aggregates.start_link_state, ("payment_events",)),
    "roster": Job(aggregates.start_import_dedup, ("import_rows",)),
    "hourly_delivery": Job(
        aggregates.start_hourly_delivery, ("voice_calls", "sms_messages")
    ),
    "call_followups": Job(
        followups.start_call_followups, ("voice_calls", "sms_messages")
    ),
    "contact_sessions": Job(
        sessions.start_contact_sessions, ("voice_calls", "sms_messages")
    ),
}

STORED_TABLES = {
    table.name: table
    for table in (
        REPORT,
        sms_status.MESSAGES,
        sms_status.WITHOUT_ID,
        name_history.NAME_HISTORY,
        aggregates.LINK_STATE,
        aggregates.ROSTER,
        aggregates.HOURLY_DELIVERY,
        followups.FOLLOWUPS,
        sessions.SESSIONS,
        runs.LEDGER,
        runs.UNUSED_FILES,
        loading.TYPED_LOG,
        *loading.TYPED.values(),
        *loading.QUARANTINE.values(),
        loading.RAW_LOG,
        *loading.RAW.values(),
        *erasure.INPUTS,
        erasure.ERASURE_LOG,
    )
}
