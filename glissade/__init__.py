"""glissade: Spark DataFrame jobs for ocean-glider telemetry.

The library turns raw glider observation logs, profile tables, decoded segment
text, file listings, camera image listings and camera configuration files into
cleaned time series, quality-controlled variables, gridded sections and export
products, for many deployments at once.

Every operator is a ``DataFrame -> DataFrame`` function that keeps the work on
Spark executors; nothing is collected to the driver.
"""

__version__ = "0.1.0"
