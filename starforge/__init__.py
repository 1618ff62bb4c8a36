"""starforge: a PySpark library that turns music-streaming activity logs and song
catalogue records into an analytics-ready star schema (one fact, four dimensions),
with typed loaders, quarantine of bad records, load audits and analyst queries.

All heavy work is expressed with DataFrame operations so that Catalyst plans it and
the cluster runs it; the driver only builds plans and keeps the catalogue.
"""

__version__ = "0.1.0"
