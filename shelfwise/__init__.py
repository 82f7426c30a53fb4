"""shelfwise: profile and validate retail product catalogs with Spark.

The library selects each dataset's current product rows, unpivots their
standard and custom attributes into cells, profiles the values (comma shapes,
counts, samples, longest values, list lengths, observed types), compares them
with the declared schema and rolls the findings up into readiness reports for
one retailer or for all of them.  Every step is a DataFrame-to-DataFrame
function built from Spark's own operators.
"""

from shelfwise.sources.tables import CatalogTables, read_tables

__all__ = ["CatalogTables", "read_tables"]
