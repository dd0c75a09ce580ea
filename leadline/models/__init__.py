"""Predictive models and estimates fitted to leads, visits and ad results."""
