"""reelhouse: a Spark warehouse and report library for film-rental data.

Landed operational extracts become a typed source model, a dimensional star (calendar, flattened
dimensions, transaction facts, monthly rollups) and a set of reports, audits, change-feed jobs and
analytics, all written as DataFrame plans that Catalyst and AQE plan and run at scale.
"""

__version__ = "0.1.0"
