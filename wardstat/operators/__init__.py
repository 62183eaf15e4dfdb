"""DataFrame -> DataFrame operators: keying, sequencing, features, analytics,
machine-learning preparation, metrics, scoring and reports."""
