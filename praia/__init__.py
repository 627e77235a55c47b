"""praia: Spark-native jobs for a dated lake of property-listing feeds.

The package turns paged listing-API replies into a raw JSON Lines layer,
flattens raw records into typed processed rows, enriches them with an
elevator flag, a sea-view text flag and the distance to the nearest beach
point, and publishes curated snapshots partitioned by neighborhood.  On top
of the layers it offers market analytics, raw-layer audits, listing
histories and streaming variants of the ingest jobs.

Everything is expressed as DataFrame transformations so Catalyst plans the
work; Python runs inside tasks only where Spark has no built-in for the
rule (Unicode NFC keys, nearest-landmark search over a small shoreline).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the package's functions to executors by value, so Python workers can
# run its UDFs without the package being installed on every node.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
