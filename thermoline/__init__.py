"""thermoline: sensor telemetry and text jobs as Spark DataFrame operators.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform`` and work on tables and on Structured Streaming frames.
"""
