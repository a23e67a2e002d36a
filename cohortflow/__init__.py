"""cohortflow: longitudinal HIV-treatment cohort analytics on Spark DataFrames.

Every analysis is a plain function from a bundle of base tables to a
DataFrame, built from native Spark expressions so Catalyst can prune, push
down and plan it.  See ``cohortflow.jobs`` for one ready-made job per report.
"""

__version__ = "0.1.0"
