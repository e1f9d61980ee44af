"""occasio: context-aware dress recommendation as Spark DataFrame jobs.

The package cleans review and catalog tables, labels catalog products by
occasion, segments reviewers by body shape, scores products per context
(body cluster + occasion), blends in style similarity, ranks with a weighted
blend or boosted trees, and evaluates the lists.  Every job takes and returns
DataFrames; the heavy lifting stays inside Spark's optimizer and shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
