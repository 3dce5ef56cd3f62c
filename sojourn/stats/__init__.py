"""Statistical estimators. Spark aggregates the sample; only model-sized summaries are collected."""
