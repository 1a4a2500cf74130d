"""Time series from server scrapes: gauges, counters, alerts and forecasts."""
