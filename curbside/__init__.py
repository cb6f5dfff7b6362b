"""curbside: Spark DataFrame operators and jobs for city parking-ticket extracts.

The package merges yearly extracts whose schemas drift, profiles and cleans
them, parses dates and clock times, ranks and counts tickets, estimates
revenue per precinct, and trains, saves and applies MLlib models. Every job
is a DataFrame plan that Spark optimises and runs in parallel.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
