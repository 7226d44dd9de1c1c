"""Scalar column helpers and fixed business code lists."""
