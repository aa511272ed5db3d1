"""Bike-share station analytics on Spark, from raw feed responses to published data marts."""
