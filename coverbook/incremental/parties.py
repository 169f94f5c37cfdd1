"""Incremental merge of the partner dimension that preserves existing partners and their ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when

from coverbook.functions.columns import alias_columns
from coverbook.plans.dimensions import party_attributes


def merge_parties(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge both dimensions into one row per partner, with `change` set to kept, added or retired.

    Retired partners are retained because historical reports still reference them. Evaluating the result fails if a
    partner's existing and incoming ids differ, so a conflicting merge is never written.
    """
    combined = existing.select(
        "party_id", "party_key", lit("retired").alias("change")
    ).unionByName(
        incoming.select("party_id", "party_key", lit("added").alias("change"))
    )
    id_error = raise_error(
        concat(lit("the stored id would change for partner "), "party_key")
    )
    merged = combined.groupBy("party_key").agg(
        when(F.min("party_id") != F.max("party_id"), id_error)
        .otherwise(F.min("party_id"))
        .alias("party_id"),
        when(F.min("change") != F.max("change"), "kept")
        .otherwise(F.min("change"))
        .alias("change"),
    )
    return merged.select(
        "party_id",
        "party_key",
        *alias_columns(party_attributes(col("party_key"))),
        "change"
    )
