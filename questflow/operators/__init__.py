"""DataFrame operators: statistics, evaluation metrics, splits, features, models, scoring."""
