"""Grouped DataFrame operators that return exact results even under heavy data skew."""
