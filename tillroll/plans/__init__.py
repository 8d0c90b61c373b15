"""Whole jobs: loads, staging views, marts, quality report, nightly refresh."""
