"""Data quality checks for ingested and stored data. Bad data is reported and never fails a job."""
