"""rulecraft: team analytics and association-rule suggestions on Spark.

The library reads match logs, text team pastes, tournament team sheets and
draft sessions, turns them into baskets of species (or of full member
variants), mines frequent itemsets and association rules, and uses the ranked
rules to suggest, extend and complete team drafts.  Every job is a Spark
DataFrame plan: readers take explicit schemas, heavy steps are shuffles,
joins and aggregates, and nothing is gathered on the driver.
"""

__all__ = ["session"]
