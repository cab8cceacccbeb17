"""Schedulable multi-step pipelines that refresh the warehouse and publish the dashboard data."""
