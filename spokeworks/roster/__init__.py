"""Dormitory rosters and phone lists."""
