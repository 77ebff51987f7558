"""Tests for analytics and audits that have no equivalent SQL statement."""

from collections import Counter
from itertools import combinations

import pytest

from reachbook.analytics import campaigns, queries, sketches
from reachbook.audits.queries import input_column_profile
from reachbook.sources.tables import OUTREACH_TABLES, Outreach
from tests.support import by_hand
from tests.support.compare import (
    assert_rows_equal,
    collect_dicts,
    make_df,
    run_sql,
    read_table_rows,
)
from tests.support.metrics import steps_run
from tests.support.tables import TABLE_SCHEMAS

PAID_STATUS = "payment_successful"


def test_payment_success_probabilities_match_iterative_solution(spark, data_dir):
    events = by_hand.sort_in_file_order(read_table_rows(data_dir, "payment_events"))
    transitions = Counter()
    for link_events in by_hand.group_rows(events, "phone_number", "url").values():
        statuses = [
            event["status"] for event in link_events if event["status"] is not None
        ]
        unpaid_statuses = statuses[: [*statuses, PAID_STATUS].index(PAID_STATUS)]
        transitions.update(zip(unpaid_statuses, [*statuses[1:], None]))
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    probabilities = Counter()
    for _ in range(2_000):
        previous, probabilities = probabilities, Counter({PAID_STATUS: 1.0})
        for (source, target), count in transitions.items():
            probabilities[source] += count / outgoing_counts[source] * previous[target]

    actual = queries.payment_success_chance(spark, data_dir).collect()
    assert {status: metrics for status, *metrics in actual} == {
        status: pytest.approx(
            [n, transitions[status, PAID_STATUS] / n, probabilities[status]],
            rel=1e-9,
            abs=0,
        )
        for status, n in outgoing_counts.items()
    }


def test_column_profile(spark, data_dir):
    expected = []
    for table in OUTREACH_TABLES:
        rows = read_table_rows(data_dir, table)
        for column in (
            name for name, dtype in TABLE_SCHEMAS[table].items() if dtype == "string"
        ):
            counts = Counter(row[column] for row in rows if row[column] is not None)
            padded_count = sum(
                count for value, count in counts.items() if value != value.strip(" ")
            )
            top_value = max(sorted(counts), key=counts.get, default=None)
            expected.append(
                (
                    table,
                    column,
                    len(rows),
                    len(rows) - counts.total(),
                    counts[""],
                    padded_count,
                    len(counts),
                    max(map(len, counts), default=None),
                    top_value,
                    counts[top_value],
                )
            )
    assert_rows_equal(input_column_profile(spark, data_dir), expected)


def test_audience_estimates_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT ['week', 'campaign', NULL, 'total'][grouping(tag1, week_start) + 1] AS level,
               tag1, week_start, count(DISTINCT phone_number) AS phones
        FROM (SELECT *, date_trunc('week', sent_on)::DATE AS week_start
              FROM (FROM voice_calls UNION ALL BY NAME FROM sms_messages))
        WHERE phone_number IS NOT NULL AND sent_on IS NOT NULL
        GROUP BY ROLLUP (tag1, week_start)
    """,
    ).to_pylist()
    estimates = {
        row[:3]: row.phones
        for row in queries.approx_audience(spark, data_dir).collect()
    }
    assert estimates == {
        tuple(row.values())[:3]: pytest.approx(row["phones"], rel=0.03, abs=1)
        for row in exact
    }


def test_large_audience_sketches_stay_compact_and_count_distinct_phones(spark):
    calls = spark.range(600_000).selectExpr(
        "string(id div 2) AS phone_number",
        "'spring' AS tag1",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id % 2) * 7) AS sent_on",
    )
    sketches_df = sketches.build_audience_sketches(calls, calls)
    assert all(len(row["sketch"]) < 40_000 for row in collect_dicts(sketches_df))
    estimates = [row.phones for row in sketches.approx_audience(sketches_df).collect()]
    assert estimates == [pytest.approx(300_000, rel=0.03)] * 4


def test_duration_quantiles_are_within_one_percentile(spark, data_dir):
    calls = read_table_rows(data_dir, "voice_calls")
    reached = [call for call in calls if call["delivery_status"] == "Reached"]
    valid_calls = [
        call
        for call in reached
        if call["duration"] is not None and call["duration"] >= 0
    ]
    groups = by_hand.group_rows(valid_calls, "tag1", "language")
    actual = queries.approx_duration_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in actual) == dict.fromkeys(groups, 5)
    for row in actual:
        durations = [call["duration"] for call in groups[row[:2]]]
        assert row.calls == len(durations) and row.duration in durations
        assert (
            100 * sum(d <= row.duration for d in durations)
            >= (row.percentile - 1) * row.calls
        )
        assert (
            100 * sum(d < row.duration for d in durations)
            <= (row.percentile + 1) * row.calls
        )


def test_duration_quantiles_of_a_large_group(spark):
    calls = spark.range(1_000_000).selectExpr(
        "id AS duration",
        "'Reached' AS delivery_status",
        "'a' AS tag1",
        "'en' AS language",
    )
    for row in sketches.approx_duration_quantiles(calls).collect():
        assert row.duration == pytest.approx(row.percentile * 10_000, abs=10_000)


def assert_heavy_hitter_phones(actual, table, counts):
    total = counts.total()
    heavy_hitters = {row.phone_number: row for row in actual if row.table_name == table}
    assert {phone for phone, count in counts.items() if count * 500 >= total} <= set(
        heavy_hitters
    )
    for phone, row in heavy_hitters.items():
        assert counts[phone] * 1_000 >= total == row.table_rows
        assert abs(row.estimated_rows - counts[phone]) * 1_000 <= total


def test_heavy_hitter_phones(spark, data_dir):
    actual = queries.approx_heavy_hitter_phones(spark, data_dir).collect()
    for table in OUTREACH_TABLES:
        counts = Counter(
            row["phone_number"] for row in read_table_rows(data_dir, table)
        )
        assert_heavy_hitter_phones(actual, table, counts)


def test_heavy_hitter_phones_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 600_000, 1, 7).selectExpr("""
        CASE WHEN id % 500 = 0 THEN 'just heavy' WHEN id % 1001 = 1 THEN 'just light'
             WHEN id % 100 = 2 THEN NULL WHEN id % 100 = 3 THEN ''
             ELSE string(id) END AS phone_number
    """)
    actual = sketches.approx_heavy_phones(Outreach(df, *[df.limit(0)] * 3)).collect()
    assert_heavy_hitter_phones(
        actual, "voice_calls", Counter(row["phone_number"] for row in collect_dicts(df))
    )


def test_campaign_overlap_avoids_collecting_campaigns_for_skewed_phone(spark):
    tags = [f"c{n:03}" for n in range(520)]
    tags_by_phone = {
        "test": tags,
        "a": tags[:3],
        "b": tags[:3],
        "c": tags[2:4],
        None: tags[:2],
    }
    rows = [
        (phone, tag)
        for phone, phone_tags in tags_by_phone.items()
        for tag in [*phone_tags, None]
    ]
    calls = make_df(spark, "phone_number string, tag1 string", rows)
    tag_sets = [
        phone_tags for phone, phone_tags in tags_by_phone.items() if phone is not None
    ]
    pair_counts = Counter(
        pair for phone_tags in tag_sets for pair in combinations(phone_tags, 2)
    )
    with steps_run(spark, "Generate") as nodes:
        overlap = campaigns.campaign_overlap(calls, calls)
        actual = overlap.select("campaign_a", "campaign_b", "shared_phones").toArrow()
    assert sorted(zip(*actual.to_pydict().values())) == [
        (*pair, n) for pair, n in pair_counts.items()
    ]
    pair_explode_nodes = [
        node for node in nodes if "slice(campaigns" in node.description
    ]
    assert sum(node.counts["number of output rows"] for node in pair_explode_nodes) == 4
