"""End-to-end pipeline stages for any table with a unique ID and a binary (0/1) label.

``table.classify_table`` trains and evaluates a classifier on such a table. The passenger jobs in ``plans`` run the
same ``stages`` with domain-specific preprocessing for names, tickets and cabins. ``mllib`` exposes the generic
preprocessing as a pipeline stage for use with MLlib estimators.
"""
