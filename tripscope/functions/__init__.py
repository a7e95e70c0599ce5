"""Scalar column expressions and quantile helpers shared by the operators."""
