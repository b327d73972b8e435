"""Structured Streaming jobs over delivered files.

Every job writes each micro-batch's output under its batch id with
overwrite, so a batch replayed after a failure replaces its own output and
nothing is counted twice; stream progress lives in the query's checkpoint.
Tables are logs of per-batch results resolved on read by the same rule the
batch jobs use, so a stream's final table equals the batch job's result.
"""
