"""Jobs: each is a function of (spark, folder of input tables) that returns a DataFrame.

Jobs that persist a table also write it, to a location the caller names or
else under a fresh folder of the session's shared checkpoint location.
"""
