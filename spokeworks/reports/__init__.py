"""Exact reports on riders, the fleet, places and revenue."""
