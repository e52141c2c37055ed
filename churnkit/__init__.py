"""churnkit: customer-churn analytics as Spark DataFrame jobs.

From cancellation requests, account records and daily product usage it builds
point-in-time usage features, churn trend and reason reports, churned-versus-
retained comparisons, model-ready datasets, and keyword and sentiment
summaries of cancellation notes.
"""

__version__ = "0.1.0"
