"""wanderlog: browsing and activity history analytics on Spark.

Reads browser history exports and HTML activity exports into typed tables,
splits visits into sessions, adds time-of-day and URL-hierarchy features,
labels sites' pages with topics (a language model within a budget, a
TF-IDF + logistic classifier beyond it) and publishes a quality-checked
activity fact table. Every operator is a DataFrame -> DataFrame function.
"""

__version__ = "0.1.0"
