"""Detect phone number and name variants, and phone numbers linked by message ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lower, min_by, struct, trim

from reachbook.functions.phones import phone_digits
from reachbook.operators.columns import drop_null_rows
from reachbook.operators.components import connected_components, build_star_edges
from reachbook.operators.joins import lookup_join
from reachbook.operators.near_pairs import find_near_pairs
from reachbook.sources.tables import Outreach, all_phones


def phone_spellings(outreach: Outreach) -> DataFrame:
    """Map phone number variants that share the same digits to the most frequent variant."""
    variant_counts = (
        drop_null_rows(all_phones(outreach), "phone_number")
        .groupBy("phone_number")
        .agg(phone_digits("phone_number").alias("digits"), count("*").alias("uses"))
    )
    canonical_numbers = variant_counts.groupBy("digits").agg(
        count("digits").alias("spellings"),
        min_by("phone_number", struct(-col("uses"), "phone_number")).alias("preferred"),
    )
    return lookup_join(
        variant_counts, canonical_numbers.filter("spellings > 1"), ["digits"]
    )


def similar_contact_names(imports: DataFrame) -> DataFrame:
    """Find likely misspellings: lowercased names for the same phone at edit distance 1 or 2."""
    name_counts = (
        drop_null_rows(imports, "phone_number")
        .filter("trim(name) != ''")
        .groupBy("phone_number", lower(trim("name")).alias("name"))
        .agg(count("*").alias("rows"))
    )
    return find_near_pairs(name_counts, "phone_number", "name").select(
        "phone_number", "name_a", "name_b", "distance", "rows_a", "rows_b"
    )


def linked_phone_groups(texts: DataFrame, imports: DataFrame) -> DataFrame:
    """Assign each phone number to its connected component, using shared message ids as edges.

    The report joins names on message id alone, so it can swap names within a component.
    """
    phone_id_pairs = drop_null_rows(
        texts.select("phone_number", "msg_id").union(
            imports.select("phone_number", "id")
        ),
        "phone_number",
    )
    edges = build_star_edges(
        drop_null_rows(phone_id_pairs, "msg_id"), "phone_number", "msg_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "phone_number")
    return (
        phone_id_pairs.select("phone_number")
        .distinct()
        .join(components, "phone_number", "left")
        .selectExpr(
            "phone_number",
            "coalesce(component, phone_number) AS group_phone",
            "coalesce(size, 1) AS group_size",
        )
    )
