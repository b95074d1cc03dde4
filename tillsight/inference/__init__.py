"""Statistical tests that evaluate any number of experiments at once.

Input is in long format: the `by` columns identify the experiment, `group` identifies the sample and `value` holds
the observation. Null values are skipped, tests are two-sided, and undefined statistics are returned as null.
"""
