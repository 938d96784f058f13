"""adfunnel: a Spark-native warehouse for an advertising funnel.

One raw, day-partitioned session log is split into detail tables (target
customers, exposures, clicks, registrations), enriched with payload
attributes and derived demographics, and aggregated into daily marts and
reports.  Every transform is a lazy ``DataFrame -> DataFrame`` function built
from Spark SQL expressions; reading and writing happen at the edges
(``adfunnel.sources``), runnable jobs live in ``adfunnel.jobs``.
"""

__version__ = "0.1.0"
