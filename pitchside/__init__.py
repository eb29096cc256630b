"""pitchside: a Spark warehouse for football results.

Turns scraped match feeds whose columns drift from file to file, club and season
reference lists, scorer lists, honours lists and squad lists into a dimensional
warehouse (dimensions, a match fact, standings, scorer, honours and roster facts)
and audits the result against column, key and reference contracts.

Every job is a DataFrame transformation; nothing passes whole through the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
