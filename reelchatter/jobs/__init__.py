"""Multi-step jobs that persist their output: loaded data, models, reports and responses."""
