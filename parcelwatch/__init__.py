"""parcelwatch: property licensing and code-enforcement analytics on Spark.

From city tables of business licenses, service requests, code complaints,
investigations and violations, the package finds the properties of concern
(licensed auto-related or hazardous-materials businesses, and unlicensed
properties flagged by indicator complaints), reports the enforcement activity
and response times at each, rolls results up to census tracts, tracks changes
between dated snapshots, and publishes CSV and GeoJSON.
"""

from parcelwatch.config import DEFAULT, ReportConfig

__all__ = ["DEFAULT", "ReportConfig"]
