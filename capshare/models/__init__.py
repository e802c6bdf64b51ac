"""Statistical models of spending and winning.

Spark aggregates the rows into sufficient statistics whose size depends only on the number of terms. The remaining
linear algebra uses matrices of a few dozen columns, regardless of data size.
"""
