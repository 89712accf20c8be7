"""Holidays, sales campaigns and their effect on order volume."""
