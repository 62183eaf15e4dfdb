"""wardstat: clinical encounter analytics and 30-day readmission risk on Spark.

The package loads patient, encounter, condition, observation and medication
extracts, keys and validates them, derives one feature row per discharged
acute visit, trains and evaluates readmission models with MLlib, scores
visits in batch and publishes risk reports.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
