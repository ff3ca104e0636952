"""Fit, evaluate, store and export linear click models."""
