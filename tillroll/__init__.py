"""Purchase analytics on Spark DataFrames.

Cleans raw invoice lines, mines product association rules, scores and
segments customers by recency, frequency and spend, checks the results and
publishes the two report tables. Every operator is a plain function over
DataFrames; the caller owns the SparkSession.
"""

__version__ = "0.1.0"
