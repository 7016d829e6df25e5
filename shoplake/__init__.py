"""Commerce and behaviour analytics on Spark DataFrames.

Cleans and flattens raw behaviour logs, routes database change feeds, keeps
dimension tables current, enriches orders and flags first purchases, joins
orders to their lines and reports audience and revenue figures.  Every job is a
composition of DataFrame operators, so the same code serves batch tables and
Structured Streaming queries.
"""

__version__ = "0.1.0"
