"""meridian: hierarchy- and location-aware price analytics on Spark DataFrames.

The library turns a place hierarchy (root-first navigation paths with
coordinates) and the hotels mapped to it into representative nightly prices:
exact medians over every subtree, a fill from priced places within a
great-circle radius, and keyed loads into a warehouse table.  Every operator
is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst prunes, pushes down and plans the whole job.
"""

__version__ = "0.1.0"
