"""Reusable distributed operators: latest-version selection, dense
surrogate keys, ordered scans, rule-based validation and graph iteration."""
