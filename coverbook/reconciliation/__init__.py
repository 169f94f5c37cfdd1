"""Finance vs. accounting reconciliation: summaries, alternative closing bases and transaction-level drill-downs."""
