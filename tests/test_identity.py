"""Tests for name matching and identity resolution. All names and phone numbers are synthetic."""

import itertools
import random
import unicodedata
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from reachbook.analytics.queries import collections_by_campaign
from reachbook.identity import people, queries
from reachbook.schemas import TABLE_SCHEMAS
from reachbook.workspace import materialize
from tests.support import by_hand
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    read_table_rows,
)

FRONT_DESK_PHONE = "555"


def resolve_listings(spark, listings, placeholders=()):
    """Resolve identities for (message ID, SMS phone or None, imported phone, name) tuples."""
    sms_messages = [
        {"row_no": n, "msg_id": msg_id, "phone_number": sms_phone}
        for n, (msg_id, sms_phone, _, _) in enumerate(listings)
        if sms_phone
    ]
    imports = [
        (1, n, import_phone, msg_id, name)
        for n, (msg_id, _, import_phone, name) in enumerate(listings)
    ]
    return people.resolve_contact_identities(
        make_df(spark, TABLE_SCHEMAS["sms_messages"], sms_messages),
        make_df(spark, TABLE_SCHEMAS["import_rows"], imports),
        placeholders,
    )


def test_similar_names_match_brute_force_comparison(spark, data_dir):
    rows = [
        row
        for row in read_table_rows(data_dir, "import_rows")
        if row["phone_number"] is not None
    ]
    expected = []
    for (phone,), listings in by_hand.group_rows(rows, "phone_number").items():
        name_counts = Counter(
            (row["name"] or "").lower().strip(" ") for row in listings
        )
        for a, b in itertools.combinations(sorted(set(name_counts) - {""}), 2):
            if (
                abs(len(a) - len(b)) <= 2
                and (distance := by_hand.edit_distance(a, b)) <= 2
            ):
                expected.append((phone, a, b, distance, name_counts[a], name_counts[b]))
    assert_rows_equal(queries.similar_contact_names(spark, data_dir), expected)


def test_identity_resolution_rules(spark):
    listings_by_person = {
        "spelled in many ways": [
            ("a1", "101", "101", "José Marlowe"),
            ("a2", "+101", "0101", 'MARLOWE, Jose "Pepe"'),
            ("a3", None, "1-01", "José Marlow"),
            ("a4", "101", "101", "José Marlowe"),
            ("a5", "101", "101", "José arlowe"),
            ("a1", None, "101", None),
            ("a6", "101", "101", "José Marlowe\nc/o the bakery"),
        ],
        "shares that handset": [("b1", "101", "101", "Ines Marlowe")],
        "unknown on that handset": [("b2", "101", "101", None)],
        "a namesake elsewhere": [
            ("c1", "102", "102", "José Marlowe"),
            ("c2", "102", "102", ""),
        ],
        "changed numbers": [
            ("d1", "103", "103", "Kim Osei"),
            ("d1", None, "104", "Kim Osei"),
            ("d2", "104", "104", "kim osei"),
        ],
        "listed a line off": [
            ("e1", "105", "103", "Lena Voss"),
            ("e2", "105", "105", "Lena Voss"),
        ],
        "short name": [("f1", "106", "106", "Jo Li")],
        "another short name": [("f2", "106", "106", "Bo Li")],
        "once listed at the desk": [("g1", "107", FRONT_DESK_PHONE, "Omar Reyes")],
        "a namesake listed at the desk": [
            ("g2", "108", FRONT_DESK_PHONE, "Omar Reyes")
        ],
        "thirteen spellings": [
            (f"j{n}", "109", "109", f"Rosalind Whitake{letter}")
            for n, letter in enumerate("abcdefghijklm")
        ],
        "a namesake at the desk": [
            ("k1", FRONT_DESK_PHONE, FRONT_DESK_PHONE, "Sam Okoro")
        ],
        "another namesake at the desk": [
            ("k2", FRONT_DESK_PHONE, FRONT_DESK_PHONE, "Sam Okoro"),
            ("k2", None, FRONT_DESK_PHONE, None),
        ],
        "an id listed under many numbers": [
            ("m", "110", f"3{n}", "Tao Brandt") for n in range(6)
        ],
        "nothing known": [(None, None, None, None)],
        "nothing known either": [(None, None, "unknown", None)],
        **{
            f"at the desk {n}": [
                (f"h{n}", FRONT_DESK_PHONE, FRONT_DESK_PHONE, f"Desk Visitor {n}")
            ]
            for n in range(20)
        },
        **{
            f"without a real id {n}": [("0", None, f"2{n}", "Sam Okoro")]
            for n in range(6)
        },
        **{
            f"unknown at the desk {n}": [
                (f"i{n}", FRONT_DESK_PHONE, FRONT_DESK_PHONE, None)
            ]
            for n in range(2)
        },
    }
    true_labels = [
        person for person, listings in listings_by_person.items() for _ in listings
    ]
    rows = collect_dicts(
        resolve_listings(
            spark,
            list(itertools.chain(*listings_by_person.values())),
            [FRONT_DESK_PHONE],
        )
    )
    clusters = by_hand.group_rows(rows, "person_id").values()
    assert sorted(
        [true_labels[row["line_no"]] for row in cluster] for cluster in clusters
    ) == sorted(
        [person] * len(listings) for person, listings in listings_by_person.items()
    )
    first_person = {
        (row["person_name"], row["person_phone"])
        for row in rows
        if row["person_id"] == "1-0"
    }
    assert first_person == {("José Marlowe", "101")}


def test_pairwise_precision_and_recall_on_labeled_data(spark):
    rng = random.Random(8)
    syllables = ["ka", "lé", "mo", "ri", "su", "tha", "vü", "zen"]
    words = ["".join(rng.choices(syllables, k=3)) for _ in range(90)]
    phones = [str(1_000 + rng.randrange(2_000)) for _ in range(600)] + [
        FRONT_DESK_PHONE
    ] * 30

    def perturb_name(name):
        index = rng.randrange(len(name))
        return rng.choice(
            [
                name,
                name,
                name.upper(),
                ", ".join(reversed(name.split())),
                unicodedata.normalize("NFD", name),
                name[:index] + name[index + 1 :],
            ]
        )

    listings, true_labels = [], []
    for person, phone in enumerate(phones):
        name = " ".join(rng.sample(words, 2)).title()
        for message in range(rng.randint(1, 5)):
            import_phone = rng.choice(phones) if rng.random() < 0.05 else phone
            sms_phone = phone if rng.random() < 0.9 else None
            listings.append(
                (f"{person}/{message}", sms_phone, import_phone, perturb_name(name))
            )
            true_labels.append(person)

    def count_pairs(labels):
        return sum(count * (count - 1) // 2 for count in Counter(labels).values())

    identities = resolve_listings(spark, listings, [FRONT_DESK_PHONE]).orderBy(
        "line_no"
    )
    predicted_labels = [row.person_id for row in identities.collect()]
    true_positives = count_pairs(zip(predicted_labels, true_labels))
    assert true_positives / count_pairs(predicted_labels) > 0.98
    assert true_positives / count_pairs(true_labels) > 0.9


def test_phone_with_many_people_or_links_is_not_treated_as_placeholder(spark):
    listings = [
        (f"{size}/{person}/{message}", str(size), str(size), f"Lodger Number {person}")
        for size in (1, 6, 7, 50)
        for person in range(size)
        for message in range(2)
    ]
    identities = materialize(resolve_listings(spark, listings), "identities")
    person_counts = (
        identities.select("home", "home_people", "person_id")
        .distinct()
        .groupBy(1, 2)
        .count()
    )
    assert_rows_equal(
        person_counts, [(str(size), size, size) for size in (1, 6, 7, 50)]
    )

    payments = [
        (n, "1", f"u{n}", None, "payment_successful", Decimal(5)) for n in range(11)
    ]
    outcomes = people.person_outcomes(
        identities,
        make_df(spark, TABLE_SCHEMAS["voice_calls"], []),
        make_df(spark, TABLE_SCHEMAS["payment_events"], payments),
    )
    paid_outcomes = outcomes.filter("paid_links > 0").select(
        "person_id", "paid_links", "collected"
    )
    assert_rows_equal(paid_outcomes, [("1-0", 11, Decimal(55))])


def test_every_listing_resolves_to_one_person(spark, data_dir):
    identities = queries.resolve_contact_identities(spark, data_dir).filter(
        "person_id IS NOT NULL"
    )
    listings = [
        (row["file_no"], row["line_no"])
        for row in read_table_rows(data_dir, "import_rows")
    ]
    assert_rows_equal(identities.select("file_no", "line_no"), listings)


def test_outcomes_are_aggregated_per_person_across_phones(spark):
    identities = resolve_listings(
        spark,
        [
            ("a", "101", "102", "Kim Osei"),
            ("b", "102", "102", "Kim Osei"),
            ("c", "101", "101", "Kim Osei"),
            ("d", "101", "101", "Lena Voss"),
            ("e", FRONT_DESK_PHONE, FRONT_DESK_PHONE, "Sam Okoro"),
            ("f", FRONT_DESK_PHONE, FRONT_DESK_PHONE, "Sam Okoro"),
        ],
        placeholders=[f"+{FRONT_DESK_PHONE}"],
    )
    calls = [
        {"row_no": 1, "phone_number": "+101", "delivery_status": "Reached"},
        {"row_no": 2, "phone_number": "102"},
    ]
    payments = [
        (row_no, phone, "u", None, "payment_successful", Decimal(5))
        for row_no, phone in enumerate(["101", "0102", "999", FRONT_DESK_PHONE, None])
    ]
    outcomes = people.person_outcomes(
        identities,
        make_df(spark, TABLE_SCHEMAS["voice_calls"], calls),
        make_df(spark, TABLE_SCHEMAS["payment_events"], payments),
    )
    assert_rows_equal(
        outcomes,
        [
            ("1-0", "Kim Osei", "101", 3, 2, 1, 2, 2, Decimal(10), None),
            ("1-3", "Lena Voss", "101", 1, 0, 0, 0, 0, Decimal(0), None),
            ("1-4", "Sam Okoro", FRONT_DESK_PHONE, 1, 0, 0, 0, 0, Decimal(0), None),
            ("1-5", "Sam Okoro", FRONT_DESK_PHONE, 1, 0, 0, 0, 0, Decimal(0), None),
            (None, None, "999", 0, 0, 0, 1, 1, Decimal(5), "not_listed"),
            (None, None, FRONT_DESK_PHONE, 0, 0, 0, 1, 1, Decimal(5), "placeholder"),
            (None, None, None, 0, 0, 0, 1, 1, Decimal(5), "no_number"),
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_payment_totals_reconcile_and_placeholder_payments_are_unattributed(
    spark, sample_dir, scale
):
    data_dir = str(Path(sample_dir).with_name(scale))
    outcomes = collect_dicts(queries.person_outcomes(spark, data_dir))
    placeholders = [
        row["person_phone"] for row in outcomes if row["uncredited"] == "placeholder"
    ]
    assert placeholders == ["999000000000"]
    campaigns = collect_dicts(collections_by_campaign(spark, data_dir))
    for metric in ("paid_links", "collected"):
        assert sum(row[metric] for row in outcomes) == sum(
            row[metric] for row in campaigns
        )
