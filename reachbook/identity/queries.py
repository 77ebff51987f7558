"""Identity resolution jobs that run on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reachbook.identity import people, spellings
from reachbook.schemas import PLACEHOLDER_NUMBERS
from reachbook.sources.tables import read_outreach, read_table, read_tables
from reachbook.workspace import materialize

_TEXTS_AND_IMPORTS = ("sms_messages", "import_rows")


def phone_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map phone numbers with multiple formats across the inputs to their most frequent format."""
    return spellings.phone_spellings(read_outreach(spark, data_dir))


def similar_contact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate names imported for the same phone number."""
    return spellings.similar_contact_names(read_table(spark, data_dir, "import_rows"))


def linked_phone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phone numbers that are transitively linked by shared message ids."""
    return spellings.linked_phone_groups(
        *read_tables(spark, data_dir, *_TEXTS_AND_IMPORTS)
    )


def resolve_contact_identities(
    spark: SparkSession,
    data_dir: str,
    placeholders: Sequence[str] = PLACEHOLDER_NUMBERS,
) -> DataFrame:
    """Resolve each import row to a person, handling misspellings, new numbers and shared phones."""
    texts, imports = read_tables(spark, data_dir, *_TEXTS_AND_IMPORTS)
    return people.resolve_contact_identities(texts, imports, placeholders)


def person_outcomes(
    spark: SparkSession,
    data_dir: str,
    placeholders: Sequence[str] = PLACEHOLDER_NUMBERS,
) -> DataFrame:
    """Aggregate calls, clicks and amounts collected by person instead of by raw phone number."""
    identities = materialize(
        resolve_contact_identities(spark, data_dir, placeholders), "people"
    )
    calls, payments = read_tables(spark, data_dir, "voice_calls", "payment_events")
    return people.person_outcomes(identities, calls, payments)
