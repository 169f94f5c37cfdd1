"""Record linkage jobs for data without a reliable join key."""

from pyspark.sql import DataFrame, SparkSession

from coverbook.functions.money import cast_decimals_to_money
from coverbook.incremental.contracts import usable_changes
from coverbook.linkage.damaged_ids import repair_ids
from coverbook.linkage.renewals import (
    MAX_RENEWAL_GAP_DAYS,
    aggregate_new_and_renewed,
    build_renewal_chains,
)
from coverbook.linkage.respelled import reconcile_by_canonical_name
from coverbook.linkage.spelling import cluster_spelling_variants
from coverbook.plans.inputs import (
    read_contracts,
    read_transaction_fact,
    read_transactions,
)
from coverbook.sources.raw import CLOSING, CONTRACT_CHANGES


def party_spelling_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each partner key to its canonical spelling so that a partner's premium is not split across keys."""
    key_counts = read_transactions(spark, input_dir).selectExpr(
        "charged_party AS party_key", "1 AS transaction_count"
    )
    return cluster_spelling_variants(key_counts)


def reconciliation_by_proper_spelling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile with misspelt partners merged and underscores ignored, to isolate non-clerical discrepancies."""
    return cast_decimals_to_money(
        reconcile_by_canonical_name(
            read_transaction_fact(spark, input_dir), CLOSING.read(spark, input_dir)
        )
    )


def contract_renewal_chains(
    spark: SparkSession, input_dir: str, longest_gap_days: int = MAX_RENEWAL_GAP_DAYS
) -> DataFrame:
    """Trace each contract term back to its original term to distinguish new business from renewals."""
    return build_renewal_chains(read_contracts(spark, input_dir), longest_gap_days)


def new_and_renewed_business(
    spark: SparkSession, input_dir: str, longest_gap_days: int = MAX_RENEWAL_GAP_DAYS
) -> DataFrame:
    """Split the premium acquired per product and month into new business and renewals."""
    return cast_decimals_to_money(
        aggregate_new_and_renewed(read_contracts(spark, input_dir), longest_gap_days)
    )


def damaged_user_id_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all valid contracts, disambiguating customers who share a spreadsheet-corrupted id."""
    changes = usable_changes(CONTRACT_CHANGES.read(spark, input_dir))
    return cast_decimals_to_money(repair_ids(read_contracts(spark, input_dir), changes))
