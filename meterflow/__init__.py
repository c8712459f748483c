"""meterflow: building energy telemetry analytics on Spark DataFrames.

Raw signal exports (one long table of text lines) are parsed into typed
readings, classified by a rule table, profiled, resampled to UTC hours with a
rule per signal, loaded into an idempotent observation store and turned into
energy indicators (heat-pump COP, self-sufficiency, battery cycling, load
profiles, correlations, seasonal forecasts).

Every operator is a ``DataFrame -> DataFrame`` function; the job functions in
:mod:`meterflow.plans.jobs` read the input tables from a folder and wire the
operators together.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
