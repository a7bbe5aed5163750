"""stormgauge: weather-and-traffic analytics as Spark DataFrame jobs.

The package cleans raw road-sensor and weather-station feeds, joins them on
city and nearest hour, profiles any table, estimates accident and congestion
risk under extreme weather with a distributed bootstrap, and fits a factor
model to the joined measures.  Every operator takes and returns Spark
DataFrames so it composes with ``df.transform`` and lets Catalyst plan the
work.
"""

__version__ = "0.1.0"
