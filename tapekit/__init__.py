"""Trade-and-quote analytics on Spark DataFrames."""
