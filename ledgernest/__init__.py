"""ledgernest: turn flat banking feeds into nested, keyed change events on Spark.

The library reads three feeds (accounts, account-party relations, party
addresses), nests every account's parties and their addresses into one
document, wraps it in a versioned event envelope and encodes it as a keyed
JSON message.  Around that job it offers the feed work a data team needs:
landing-file ingestion with quarantine, current-state merges and histories,
data-quality reports, linkage of related parties and streaming variants.

Everything is written with the DataFrame API so that Catalyst plans it and the
work runs distributed; the caller owns the SparkSession and passes paths.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
