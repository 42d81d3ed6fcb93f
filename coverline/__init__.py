"""Basketball betting lines and box scores on Spark.

The library loads raw sportsbook and league responses into keyed tables, links the two feeds,
and measures how often teams beat the spread with and without each of their players.
"""

__version__ = "0.1.0"
