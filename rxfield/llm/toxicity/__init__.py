"""Toxicity scoring with gradient-boosted trees on dense text features and isotonic calibration."""
