"""The study's business rules, implemented as DataFrame transformations.

This package does not read extracts or publish tables. Parameters such as ``files`` and ``cells``
are the ``Grouping`` of the history table being processed; ``sojourn.plans`` computes these
groupings and composes the transformations.
"""
