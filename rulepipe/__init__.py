"""rulepipe: configuration-driven batch pipelines for credit stress-test inputs on Apache Spark.

A job is described as data (datasets, lookup joins, staged SQL column rules and targets);
the library turns that description into ordinary DataFrame plans and writes the results.
Every operator is a plain function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
