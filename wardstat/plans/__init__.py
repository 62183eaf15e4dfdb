"""Jobs: load, features, training, scoring, reports, and the whole flow."""
