"""callmetrics: call-record quality analytics on Spark DataFrames.

Raw call detail records and the site list arrive as text.  The library lands
them (bronze), deduplicates, types and validates them while logging rejects
(silver), rolls valid calls up per site and start hour (gold) and answers
reliability questions over the result.  Every operator is a function from
DataFrames to DataFrames built on Spark's built-in expressions, so Catalyst
plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
