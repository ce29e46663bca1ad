"""Whole jobs over a folder of pricing tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs with
their declared schemas and returns a lazy DataFrame (jobs that must write also
write their tables). Reference SQL constants beside the jobs state the same
results in plain SQL over tables of the same names, for cross-checking.
"""
