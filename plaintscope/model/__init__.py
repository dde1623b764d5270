"""Predicting whether a complaint ends in relief: labels, encoding, fitting and evaluation."""
