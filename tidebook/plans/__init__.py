"""Load jobs that transform raw API responses and polled rates into warehouse facts.

Every load takes `(inputs, warehouse, as_of, retention_days)`. Rows are dated by their collection
run, so one call can load any number of runs and days; `as_of` only anchors lookback windows and
retention. Loads are idempotent, including when rerun after a partial failure.
"""
