"""vitrine: marketplace analytics on Spark.

The package cleans the raw extracts of a multi-seller online marketplace (orders, item
lines, payments, reviews, buyers, products, sellers), models them as a star schema of four
facts and four dimensions, evaluates dashboard measures under a filter context, and builds
report, quality, streaming and model jobs on top. Every job is a lazy Spark DataFrame plan
made of built-in functions, so Catalyst prunes columns, pushes filters into the Parquet
scans and plans the shuffles.

Layout:
    sources/    declared schemas, reading extracts, publishing tables
    functions/  column expressions: cleaning, money, measure arithmetic
    operators/  reusable DataFrame operators: preparation, star, joins, measures, models
    plans/      the jobs, each a function of (spark, source) returning a DataFrame
    streaming/  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
