"""Analytic building blocks: plain DataFrame-to-DataFrame functions."""
