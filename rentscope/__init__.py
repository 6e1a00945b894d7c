"""rentscope: rental-listing crawl analytics as Spark jobs.

The library turns stored crawl output (search result pages, listing detail
pages, geocoder responses and trip-planner responses) into typed listing
records, tracks which listings are live or lost from one crawl run to the
next, and adds transit metrics to new listings. Every job is a plain
``DataFrame -> DataFrame`` function; ``rentscope.plans.jobs`` wires them to a
folder of Parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
