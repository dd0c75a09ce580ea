"""Evaluations, attendance, closings and revenue per day and product."""
