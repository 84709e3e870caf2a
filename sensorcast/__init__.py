"""Forecasting and publishing for multichannel gas-sensor time series on Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
whole-table jobs (``plans``) and Structured Streaming jobs (``streaming``).
"""

from sensorcast.spec import SensorSpec, DEFAULT_SPEC

__all__ = ["SensorSpec", "DEFAULT_SPEC"]
