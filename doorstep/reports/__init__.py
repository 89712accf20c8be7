"""Measures, rankings and drill-downs over orders, attempts, drivers, zones and weather."""
