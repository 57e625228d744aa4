"""docketry: Spark-native processing of monthly prosecutors' caseload releases.

The package turns raw release files (fixed-width dumps, dash-ruled reports,
load logs and index pages) into typed tables, cleans and redacts them, selects
the immigration cohort by statute, and assembles a validated defendant-level
table through audited joins.  Every operator is a DataFrame -> DataFrame or
Column -> Column function, so each job is a single Spark plan that Catalyst
optimises and that scales out with the cluster.
"""

__version__ = "0.1.0"
