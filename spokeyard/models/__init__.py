"""Learned models over the warehouse, built with Spark ML.

Features are aggregated with DataFrame operations (one shuffle per
grouping, partially combined), and models are fitted with Spark ML's
distributed estimators, so neither training nor scoring passes data
through the driver.
"""
