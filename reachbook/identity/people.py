"""Identity resolution for imported contacts.

An import row's ``home`` is the number its message was actually sent to. This is more reliable than
the ``listed`` number, whose column is sometimes shifted by one row. An *alias* is a pair of a phone
number and a normalized name. Two aliases resolve to the same person if

* they have the same name on a row's home and listed numbers (a number change), or
* they have nearly identical names on the same number (a misspelling).

Identical names on unrelated numbers are not merged, nor are different names on a shared phone.

A *placeholder* is a dummy number used for people without a phone. It is excluded from both rules,
so its rows are distinguished by id, and its calls and payments are left unattributed. Placeholders
are supplied by the caller, never inferred. The person count per number is reported to help find
them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    least,
    length,
    lit,
    min_by,
    regexp_substr,
    reverse,
    split,
    struct,
    when,
)

from reachbook.functions.names import name_key
from reachbook.functions.outcomes import is_reached
from reachbook.functions.phones import matches_any_phone, phone_digits
from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.operators.components import connected_components
from reachbook.operators.joins import lookup_join, salted_lookup_join
from reachbook.operators.near_pairs import find_near_pairs
from reachbook.operators.picks import mode_per_key
from reachbook.plans.engagement import aggregate_per_link
from reachbook.schemas import IMPORT_ORDER
from reachbook.workspace import materialize

# Allow at most one edit per this many characters, so that "Jo Li" does not match "Bo Li".
CHARACTERS_PER_EDIT = 7

_MEASURES = ("calls", "reached_calls", "clicks", "paid_links", "collected")


def resolve_contact_identities(
    sms: DataFrame, imports: DataFrame, placeholders: Sequence[str] = ()
) -> DataFrame:
    """Return each import row with its ``person_id`` and that person's most common name and number.

    The id is the position of the person's first row, so it is stable as more files are imported.
    ``at_placeholder`` flags rows whose home number is in ``placeholders``. ``home_people`` counts
    the people on that number; a very high count suggests an undeclared placeholder.
    """
    is_placeholder = matches_any_phone("home", placeholders).alias("at_placeholder")
    contacts = materialize(
        _with_home_phone(sms, imports).select("*", is_placeholder), "listings"
    )
    name_phones = drop_null_rows(contacts, "name_key", "home").select(
        "home", "listed", "name_key"
    )
    name_phones = materialize(name_phones.distinct(), "sightings")
    components = connected_components(
        _build_alias_edges(name_phones, placeholders)
    ).drop("size")
    named = drop_null_rows(contacts, "name_key").withColumn(
        "node", _alias_key(_anchor_key(), "name_key")
    )
    named = _left_join_salted(named, components, "node")
    named = named.select(
        *contacts.columns, coalesce("component", "node").alias("person")
    )
    named = materialize(named, "named-listings")
    unnamed = _resolve_unnamed_listings(contacts.filter("name_key IS NULL"), named)
    return _with_person_attributes(
        materialize(named.unionByName(unnamed), "resolved-listings")
    )


def person_outcomes(
    identities: DataFrame, calls: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate calls and payments per person.

    Activity on a shared phone is attributed to the person with the most import rows for it.
    Unattributed activity is kept as one row per number, with a null ``person_id`` and the reason
    in ``uncredited``: ``placeholder``, ``not_listed`` or ``no_number``.
    """
    row_counts = (
        drop_null_rows(identities, "home")
        .groupBy("home", "at_placeholder", "person_id")
        .count()
    )
    phone_owners = row_counts.groupBy("home", "at_placeholder").agg(
        min_by("person_id", struct(-col("count"), "person_id")).alias("person_id")
    )
    activity = union_by_name(
        [
            calls.select(
                "phone_number",
                expr("1 AS calls"),
                is_reached().cast("int").alias("reached_calls"),
            ),
            aggregate_per_link(
                payments, "clicks", "ends_paid", "last_paid_amount"
            ).selectExpr(
                "phone_number",
                "clicks",
                "int(ends_paid) AS paid_links",
                "if(ends_paid, last_paid_amount, NULL) AS collected",
            ),
        ]
    )
    sum_exprs = [F.sum(measure).alias(measure) for measure in _MEASURES]
    unattributed_reason = """
        CASE WHEN home IS NULL THEN 'no_number'
             WHEN person_id IS NULL THEN 'not_listed'
             WHEN at_placeholder THEN 'placeholder' END
    """
    phone_totals = materialize(
        activity.groupBy(phone_digits("phone_number").alias("home"))
        .agg(*sum_exprs)
        .join(phone_owners, "home", "left")
        .withColumn("uncredited", expr(unattributed_reason)),
        "number-outcomes",
    )
    attributed = (
        phone_totals.filter("uncredited IS NULL").groupBy("person_id").agg(*sum_exprs)
    )
    people = identities.groupBy("person_id", "person_name", "person_phone").agg(
        count("*").alias("listings")
    )
    unattributed = drop_null_rows(phone_totals, "uncredited").selectExpr(
        "home AS person_phone", *_MEASURES, "uncredited"
    )
    outcomes = union_by_name(
        [people.join(attributed, "person_id", "left"), unattributed]
    )
    return outcomes.fillna(0, ["listings", *_MEASURES])


def _with_home_phone(sms: DataFrame, imports: DataFrame) -> DataFrame:
    """Add ``listed`` and ``home`` numbers. An id sets ``home`` only if it maps to one number."""
    imports = imports.select(
        *IMPORT_ORDER,
        "id",
        "phone_number",
        "name",
        phone_digits("phone_number").alias("listed"),
    )
    candidate_phones = union_by_name(
        [
            sms.select(
                expr("msg_id AS id"), phone_digits("phone_number").alias("texted")
            ),
            imports.select("id", "listed"),
        ]
    )
    phones_by_id = (
        drop_null_rows(candidate_phones, "id")
        .groupBy("id")
        .agg(
            _single_value_or_null("texted").alias("texted"),
            _single_value_or_null("listed").alias("listed_elsewhere"),
        )
    )
    return _left_join_salted(imports, phones_by_id, "id").select(
        *imports.columns,
        coalesce("texted", "listed", "listed_elsewhere").alias("home"),
        name_key("name").alias("name_key"),
    )


def _build_misspelling_edges(
    name_phones: DataFrame, placeholders: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) between fuzzy-matched aliases on one non-placeholder number."""
    # A typo in a first letter can reorder the sorted tokens, so compare both orders.
    reversed_name = array_join(reverse(split("name_key", " ")), " ")
    name_variants = (
        name_phones.selectExpr(
            "explode(array_compact(array(home, listed))) AS number", "name_key"
        )
        .filter(~matches_any_phone("number", placeholders))
        .withColumn("spelling", explode(array("name_key", reversed_name)))
        .distinct()
    )
    min_length = least(length("spelling_a"), length("spelling_b"))
    # Digits in names distinguish people: "Visitor 1" is not a typo for "Visitor 2".
    digits_a, digits_b = (
        regexp_substr(f"name_key_{side}", lit(r"\d+")) for side in "ab"
    )
    return (
        find_near_pairs(name_variants, "number", "spelling")
        .filter(col("distance") * CHARACTERS_PER_EDIT <= min_length)
        .filter(coalesce(digits_a == digits_b, lit(True)))
        .select(
            *(_alias_key("number", f"name_key_{side}").alias(side) for side in "ab")
        )
    )


def _build_alias_edges(
    name_phones: DataFrame, placeholders: Sequence[str]
) -> DataFrame:
    """Build edges between aliases of the same person."""
    no_placeholder = ~matches_any_phone("home", placeholders) & ~matches_any_phone(
        "listed", placeholders
    )
    phone_changes = name_phones.filter("home != listed").filter(no_placeholder)
    phone_changes = phone_changes.select(
        _alias_key("home", "name_key"), _alias_key("listed", "name_key")
    )
    return _build_misspelling_edges(name_phones, placeholders).union(phone_changes)


def _resolve_unnamed_listings(unnamed: DataFrame, named: DataFrame) -> DataFrame:
    """Assign each unnamed row to the only person with its id, falling back to its home number.

    A row with no unique match on either key is treated as an unknown person.
    """
    lookup = unnamed.select("id", "home").distinct()
    for key, candidates in {
        "id": named,
        "home": named.filter("NOT at_placeholder"),
    }.items():
        person_by_key = (
            drop_null_rows(candidates, key)
            .groupBy(key)
            .agg(_single_value_or_null("person").alias(f"by_{key}"))
        )
        lookup = lookup_join(lookup, person_by_key, [key], "left")
    person = coalesce("by_id", "by_home", _anchor_key())
    return _left_join_salted(unnamed, lookup, "id", "home").select(
        *unnamed.columns, person.alias("person")
    )


def _with_person_attributes(contacts: DataFrame) -> DataFrame:
    first_row = F.min(struct(*IMPORT_ORDER))
    people = contacts.groupBy("person").agg(
        concat_ws("-", first_row["file_no"], first_row["line_no"]).alias("person_id")
    )
    names = mode_per_key(drop_null_rows(contacts, "name_key"), ["person"], "name")
    phones = mode_per_key(contacts, ["person"], "home")
    people = people.join(names.toDF("person", "person_name"), "person", "left").join(
        phones.toDF("person", "person_phone"), "person", "left"
    )
    people_per_phone = drop_null_rows(contacts, "home").groupBy("home")
    people_per_phone = people_per_phone.agg(
        count_distinct("person").alias("home_people")
    )
    key_counts = contacts.groupBy("home").count()
    enriched = _left_join_salted(contacts, people, "person").drop(
        "listed", "name_key", "person"
    )
    return salted_lookup_join(
        enriched, people_per_phone, ["home"], "left", IMPORT_ORDER, sizes=key_counts
    )


def _left_join_salted(
    contacts: DataFrame, lookup: DataFrame, *join_keys: str
) -> DataFrame:
    return salted_lookup_join(contacts, lookup, join_keys, "left", row_id=IMPORT_ORDER)


def _single_value_or_null(column: str) -> Column:
    """Return a group's only distinct value, or null if it has none or several."""
    return when(F.min(column) == F.max(column), F.min(column))


def _anchor_key() -> Column:
    """Key an import row by its non-placeholder home number, else its id, else its position."""
    phone_key = expr("if(at_placeholder, NULL, home)")
    id_key = concat(lit("id:"), "id")
    return coalesce(phone_key, id_key, concat_ws(":", lit("row"), *IMPORT_ORDER))


def _alias_key(phone: Column | str, name_col: str) -> Column:
    return concat_ws("|", phone, name_col)
