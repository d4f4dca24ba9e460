"""Prediction, segmentation and recommendation models trained on the ticketing tables."""
