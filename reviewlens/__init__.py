"""reviewlens: Spark analytics over business-review exports.

The package turns raw exports of a review site (businesses, reviews, tips, raw
tip export lines and two opinion word lists) into clean tables and analyses:
city rankings, item-item similarity, lexicon sentiment, user activity, yearly
archives, random samples, data-quality reports, graph and learned models.

Every analysis is a plain DataFrame -> DataFrame function built from Spark's
built-in expressions, so Catalyst plans, prunes and pushes it down.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
