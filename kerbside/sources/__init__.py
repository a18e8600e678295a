"""Reading the crash extract and report feed, and publishing results
(CSV in the project's dialect or Parquet) atomically."""
