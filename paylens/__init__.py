"""Spark-native payment analytics.

Turns raw payment attempts into audited, deduplicated sessions and answers, for every
merchant and every analysis request in one plan, the questions a payment dashboard, an
insight generator and a merchant advisor ask: success and retry metrics, funnels,
tested changes with their drivers and money impact, peer benchmarks, rule-based advice
and notebook-style sales factor tables.

Every operator is a ``DataFrame -> DataFrame`` transformation that triggers no action.
"""

__version__ = "0.1.0"
