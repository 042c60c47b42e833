"""hirelens: job-postings extraction, cleaning, warehousing and reporting on Spark.

The library turns stored job-board pages and raw JSON run files into clean,
deduplicated postings, loads them incrementally into a Parquet warehouse
(batch or Structured Streaming), and computes the dashboard reports on skill
demand, salaries, locations, companies and weekly trends.

Every operator is a function from DataFrames (plus plain parameters) to a
DataFrame, written with the DataFrame API so Catalyst plans it.
"""

__version__ = "0.1.0"
