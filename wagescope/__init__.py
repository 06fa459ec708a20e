"""wagescope: compensation and job-market analytics on Spark.

Loads salary surveys and stored job-listing pages, cleans and deduplicates
them, classifies roles and seniority, normalises pay across periods and
currencies, trims outliers, keeps fact tables current incrementally and
publishes regional salary statistics, per-listing benchmarks and data-quality
reports, all through the DataFrame API.
"""

__version__ = "0.1.0"
