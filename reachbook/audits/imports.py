"""Reconcile import summaries against sent texts and against each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from reachbook.functions.phones import phone_digits
from reachbook.operators.columns import union_by_name, drop_null_rows
from reachbook.operators.joins import salted_lookup_join
from reachbook.operators.picks import first_per_key
from reachbook.operators.running import position_block, with_running_aggregates
from reachbook.plans.contacts import ROSTER_KEY, dedup_import_summary
from reachbook.schemas import IMPORT_ORDER
from reachbook.workspace import materialize


def import_reconciliation(
    calls: DataFrame, texts: DataFrame, imports: DataFrame
) -> DataFrame:
    """Check whether each message id was both sent and imported, with a single phone number."""
    records = union_by_name(
        [
            texts.selectExpr("msg_id AS id", "phone_number", "true AS sms_rows"),
            imports.selectExpr("id", "phone_number", "true AS listings"),
            calls.selectExpr("msg_id AS id", "true AS calls"),
        ]
    )
    count_columns = ("sms_rows", "listings", "calls")
    status_expr = """
        CASE WHEN listings = 0 THEN 'not_imported'
             WHEN sms_rows = 0 AND calls > 0 THEN 'call_id'
             WHEN sms_rows = 0 THEN 'never_sent'
             WHEN phones > 1 THEN 'phone_conflict'
             ELSE 'matched' END AS verdict
    """
    return (
        drop_null_rows(records, "id")
        .groupBy("id", "phone_number")
        .agg(*(count(c).alias(c) for c in count_columns))
        .groupBy("id")
        .agg(
            *(F.sum(c).alias(c) for c in count_columns),
            expr("count(phone_number) phones")
        )
        .filter("sms_rows + listings > 0")
        .selectExpr("id", "sms_rows", "listings", "phones", status_expr)
    )


def import_file_contribution(imports: DataFrame) -> DataFrame:
    """Count new roster rows, duplicates and ignored name changes per import file."""
    roster = dedup_import_summary(imports).selectExpr(
        *ROSTER_KEY, "file_no AS kept_file", "line_no AS kept_line", "name AS kept_name"
    )
    file_stats = (
        salted_lookup_join(imports, roster, ROSTER_KEY, row_id=IMPORT_ORDER)
        .groupBy("file_no")
        .agg(
            expr("count(*) AS listed_rows"),
            expr("count_if(file_no = kept_file AND line_no = kept_line) AS kept_rows"),
            expr(
                "count_if(file_no = kept_file AND line_no > kept_line) AS repeats_within"
            ),
            expr("count_if(file_no > kept_file) AS repeats_earlier"),
            expr("count_if(name IS DISTINCT FROM kept_name) AS changed_names"),
        )
    )
    roster_size = {"roster_size": (F.sum, col("kept_rows"))}
    return with_running_aggregates(
        file_stats, [], ["file_no"], roster_size, position_block("file_no")
    )


def shifted_import_rows(texts: DataFrame, imports: DataFrame) -> DataFrame:
    """Return import rows whose phone column is shifted by one line, with the expected number.

    A row's expected number (``texted``) is the one its id was first sent to. The row *confirms* a
    shift if its phone differs from its own expected number and matches that of the row above or
    below. A *run* (``stretch``) is a sequence of consecutive rows in which none contradicts a shift
    in that direction; an unsent id is not itself a contradiction. For each run with a confirmed
    shift, the result includes all rows between confirming rows, plus any others that meet at least
    one of the two conditions. Phone numbers are compared by digits only.
    """
    sent = texts.select("msg_id", "row_no", phone_digits("phone_number"))
    sent = drop_null_rows(sent.toDF("id", "row_no", "texted"), "id", "texted")
    sent = first_per_key(sent, ["id"], ["row_no"]).drop("row_no")
    rows = imports.select(*IMPORT_ORDER, "id", "phone_number")
    rows = materialize(
        salted_lookup_join(rows, sent, ["id"], "left", IMPORT_ORDER), "texted-listings"
    )
    run_keys = ["file_no", "upwards", "stretch"]
    candidates = materialize(_find_shift_candidates(rows), "stretches")
    confirmed_runs = (
        candidates.filter("borrowed AND wrong")
        .groupBy(*run_keys)
        .agg(
            F.min("line_no").alias("first_proof"), F.max("line_no").alias("last_proof")
        )
    )
    return (
        salted_lookup_join(candidates, confirmed_runs, run_keys, row_id=["line_no"])
        .filter("borrowed OR wrong OR line_no BETWEEN first_proof AND last_proof")
        .select(*IMPORT_ORDER, "id", "phone_number", "texted")
        .distinct()
    )


def _find_shift_candidates(df: DataFrame) -> DataFrame:
    """Return possibly shifted rows, once per direction. Comparisons with unsent ids are null."""
    keys = ["file_no", "upwards"]
    block = position_block("place", bits=16)
    bidirectional = df.withColumn("listed", phone_digits("phone_number")).selectExpr(
        "*", "stack(2, false, line_no, true, ~line_no) AS (upwards, place)"
    )
    lag_agg = {"neighbour": (F.max, struct("place", "texted"))}
    compared = with_running_aggregates(
        bidirectional, keys, ["place"], lag_agg, block, include_current=False
    )
    compared = compared.selectExpr(
        "* EXCEPT (neighbour, listed)",
        "listed = neighbour.texted AS borrowed",
        "listed != texted AS wrong",
    )
    is_run_boundary = expr("NOT coalesce(borrowed, wrong, true)")
    run_id_agg = {"stretch": (F.sum, is_run_boundary.cast("bigint"))}
    runs = with_running_aggregates(
        materialize(compared, "neighbours"), keys, ["place"], run_id_agg, block
    )
    return runs.filter(~is_run_boundary).filter("wrong IS NOT FALSE")
