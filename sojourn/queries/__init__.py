"""One query per study result. Each takes a session and an extracts folder and returns a DataFrame.

Queries that depend on the study's parameters take ``settings``. Queries that publish a table,
a report or diagnostics take ``output``, which defaults to a new folder under the shared
checkpoint folder. The ``sql`` folder contains the equivalent queries in plain SQL.
"""
