"""DataFrame-to-DataFrame operators: rides, weather, daily facts, views, analyses, audits, sketches, models.

Each function takes and returns DataFrames and performs no I/O, so they
compose into larger plans that Catalyst optimises as one.
"""
