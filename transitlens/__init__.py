"""transitlens: bus reliability analytics on Spark.

From stored real-time arrival feeds the library picks the best poll of each
stop visit, pairs terminal visits into runs, builds scheduled and actual
travel-time profiles by half-hour arrival slot and day type, suggests the
latest bus to take for a target arrival time and reports how often that bus
has run late.  Every operator is a DataFrame -> DataFrame function built on
Spark's own expressions, so a whole network runs in one plan.
"""

__version__ = "0.1.0"
