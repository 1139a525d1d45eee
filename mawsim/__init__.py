"""mawsim: retail analytics on Spark for shops whose demand follows a calendar of events.

The package turns raw shop tables into a quality-checked star schema, attributes
sales to overlapping calendar events, reports sales KPIs, builds demand features,
forecasts daily demand, monitors drift, gates model promotion, flags stock risks
and segments customers.  Every operator is a DataFrame -> DataFrame function; the
``plans`` package wires them into jobs that read a folder of source tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
