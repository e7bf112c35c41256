"""dealvault: a Spark-native deal-segmented product warehouse.

Products are classified into overlapping deals by analyst-kept rules, new deals
are backfilled, a JSON change feed is validated, de-duplicated and tagged, and a
Data Vault (hubs, link, satellites) plus product history is derived from the
landing rows. Every transform is a DataFrame -> DataFrame function built from
Spark's own expressions, shared by batch and streaming jobs.
"""

__all__ = ["schemas", "session"]
