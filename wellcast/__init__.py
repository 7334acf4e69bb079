"""Spark-native analytics for groundwater level and rainfall telemetry.

Subpackages: ``sources`` (table and upload reads), ``functions`` (column
expressions), ``operators`` (DataFrame-in / DataFrame-out steps), ``sinks``
(table writers), ``plans`` (batch jobs) and ``streaming`` (streaming jobs).
"""

__version__ = "0.1.0"
