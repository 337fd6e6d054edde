"""DataFrame -> DataFrame analytics. No operator collects rows or changes
session settings; only the jobs in ``ladle.plans`` trigger actions."""
