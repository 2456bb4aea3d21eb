"""DataFrame-to-DataFrame transformations, independent of where the input is stored.

Readings stay in *wide* format (one column per pollutant) through shuffles, because it has a sixth
as many rows as the *long* format (one row per pollutant) used for results.
"""
