"""airpair: paired weather and particulate-matter sensor streams on Spark.

Decodes and validates JSON sensor messages, derives measures and air-quality
levels, averages each stream over event-time windows, joins the two streams
window by window, measures how they correlate, and summarizes and compares
the results of streaming runs.  Every operator is a DataFrame-to-DataFrame
function built from Spark's own expressions, so the same code serves static
tables and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
