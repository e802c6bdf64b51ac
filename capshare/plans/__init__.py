"""Batch jobs, grouped by domain.

Each module contains DataFrame transformations, and jobs that take a SparkSession and an input directory and apply
those transformations to the input tables. A ``.sql`` file next to a module specifies the result of the job with the
same name.
"""
