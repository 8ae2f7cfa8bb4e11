"""Typed scans of the exports, the table bundle, and atomic snapshot publishing."""
